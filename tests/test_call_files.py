"""Call files with readable and damaged records, made up for the test."""

from __future__ import annotations

import os

from deskware.sources.call_files import load_call_files

GOOD = ['1,"Dana, the ""boss""",01/02/2024,"two\nlines",5$,7,2,2024-02-01 10:00:00.000000', "2,b,,0,,,,2024-02-01 10:00:00"]
BAD = {"number": "3,b,01/02/2024,0,,n/a,2,2024-02-01 10:00:00", "fields": "4,b,01/02/2024,0", "time": "5,b,01/02/2024,0,,7,2,soon"}


def test_damaged_records_are_set_aside_whole(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    more = {6: '6,b,01/02/2024,"a\nb",,7,2,2024-02-01 10:00:00,x'}
    with open(f"{scratch_dir}/in/calls.csv", "w") as file:
        file.write("\n".join([GOOD[0], *BAD.values(), more[6], GOOD[1]]) + "\n")
    rejected = {r.src_seq: (r.reason, r.line.strip()) for r in load_call_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()}
    assert rejected == {i + 3: item for i, item in enumerate(BAD.items())} | {6: ("fields", more[6])}
    calls = {r.src_seq: r for r in spark.read.parquet(f"{scratch_dir}/out/calls").collect()}
    assert set(calls) == {1, 2}
    assert (calls[1].broker, calls[1].stock, calls[1].iid) == ('Dana, the "boss"', "two\nlines", 7)
    assert calls[2].value is None and calls[2].iid is None
