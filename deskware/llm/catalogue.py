"""License scan of source files against a catalogue of licenses.

Files and license templates (the usual notice and the full text of each
license) are sparse TF-IDF vectors over runs of three words.  A file is
compared with a template on the terms that the template has, so a notice at
the head of a long file counts as much as one alone.  How far the cosine may
fall when a template is only nearly whole follows from the template's own
weights, so this comparison loses no file; the share of terms held then
decides.  A file that shows no license takes that of the nearest license
files, found by joining folders with the folders above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskware.llm.tables import stored

RUN = 3
# Least share of a template's terms, in percent: a notice must be whole, a full text may have lost some.
LEAST = {"notice": 100, "text": 90}
LICENSE_FILES = ("license", "licence", "copying")


def terms(text: str) -> Column:
    """Distinct runs of three words; words are ASCII letters and digits, in any case."""
    words = F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.lower)

    def runs(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - RUN + 1, F.lit(0)))
        return F.transform(starts, lambda w, i: F.array_join(F.slice(words, i + 1, RUN), " "))

    # As the element of an array the words are found once; named in ``runs`` directly, they would be for each run anew.
    return F.array_distinct(F.flatten(F.transform(F.array(words), runs)))


def templates(catalogue: DataFrame) -> DataFrame:
    """A row for each term of each template: its weight, and the template's size, length and least cosine."""
    both = catalogue.select("license_id", "name", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("body")) for kind in LEAST))))
    rows = both.select("license_id", "name", "kind", F.explode(terms("body")).alias("term"))
    # A term found in few templates says more about which license it is.
    held = rows.groupBy("term").agg(F.count("*").alias("held"))
    count = catalogue.agg(F.count("*") * len(LEAST)).scalar()
    weighed = rows.join(held, "term").withColumn("weight", F.log((1 + count) / F.col("held")) + 1)
    template = Window.partitionBy("license_id", "kind")
    square = F.col("weight") * F.col("weight")
    sized = weighed.withColumn("size", F.count("*").over(template)).withColumn("length", F.sum(square).over(template))
    # The cosine is least when the heaviest terms are those missing.
    percent = F.when(F.col("kind") == "text", LEAST["text"]).otherwise(LEAST["notice"])
    missing = F.floor(F.col("size") * (100 - percent) / 100)
    heaviest = F.row_number().over(template.orderBy(F.desc("weight"), "term")) <= missing
    lost = F.coalesce(F.sum(F.when(F.col("heaviest"), square)).over(template), F.lit(0.0))
    return sized.withColumn("heaviest", heaviest).select("license_id", "name", "kind", "term", "weight", "size", "length", percent.alias("percent"),
                                                         F.sqrt(1 - lost / F.col("length")).alias("least_cosine"))


def shown(files: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``file_id`` and the license that each file shows itself: held (terms), license_id, license, score.

    Most terms held wins, then the lowest license_id.
    """
    known = stored(templates(catalogue), "license-templates")
    found = files.select("file_id", F.explode(terms("text")).alias("term")).join(known, "term")
    square = F.col("weight") * F.col("weight")
    # Both vectors have the same weight in a term, so the product of a file's part with a template is the part's own length.
    near = found.groupBy("file_id", "license_id", "name", "kind", "size", "length", "percent", "least_cosine").agg(
        F.count("*").alias("held"), F.sqrt(F.sum(square) / F.col("length")).alias("cosine"))
    # A hair's breadth for rounding in the sums.
    whole = near.where(F.col("cosine") >= F.col("least_cosine") - 1e-9).where(100 * F.col("held") >= F.col("percent") * F.col("size"))
    best = F.max(F.struct("held", (-F.col("license_id")).alias("order"), (F.col("held") / F.col("size")).alias("score"), F.col("name").alias("license")))
    return whole.groupBy("file_id").agg(best.alias("b")).select(
        "file_id", "b.held", (-F.col("b.order")).alias("license_id"), "b.license", "b.score")


def nearest(folders: DataFrame, deciding: DataFrame) -> DataFrame:
    """For each of the distinct ``folders`` the nearest one in ``deciding`` from itself upward, with its columns."""
    parts = F.split("folder", "/")
    # The top, above all folders, is the empty text.
    upward = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    steps = folders.select(F.col("folder").alias("below"), F.inline(upward))
    found = steps.join(deciding, F.col("above") == F.col("folder"))
    return found.groupBy("below").agg(F.max_by(F.struct(*deciding.columns), "depth").alias("nearest"))


def scanned(files: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The license of every row of ``files`` (file_id, path, text) by ``catalogue`` (license_id, name, notice, text).

    ``basis`` is ``own`` when the file shows a license itself; else the
    nearest folder with license files decides: ``inherited`` when one of them
    shows a license, ``unknown`` when none does, and ``none`` where there is
    no such folder.  ``folder`` is the deciding folder, ``score`` the share of
    the license's terms held.  A NULL or empty text shows nothing; a NULL path
    stands at the top.  Ids are unique; paths may repeat.
    """
    own = stored(shown(files, catalogue), "shown-licenses")
    path = F.coalesce("path", F.lit(""))
    in_folder = F.regexp_extract(path, r"(?s)^(.*)/", 1)
    stem = F.lower(F.regexp_extract(F.substring_index(path, "/", -1), "^[^.-]*", 0))
    rows = files.select("file_id", "path", in_folder.alias("folder"), stem.isin(*LICENSE_FILES).alias("decides"))

    facts = F.struct("held", (-F.col("license_id")).alias("order"), "license_id", "license", "score")
    deciding = rows.where("decides").join(own, "file_id", "left").groupBy("folder").agg(
        F.max(F.when(F.col("license_id").isNotNull(), facts)).alias("granted"))
    above = nearest(rows.select("folder").distinct(), deciding)
    judged = rows.join(own, "file_id", "left").join(above, F.col("folder") == F.col("below"), "left")
    is_own = F.col("license_id").isNotNull()

    def result(name: str) -> Column:
        return F.when(is_own, F.col(name)).otherwise(F.col(f"nearest.granted.{name}")).alias(name)

    basis = F.when(is_own, "own").when(F.col("nearest").isNull(), "none").when(F.col("nearest.granted").isNull(), "unknown").otherwise("inherited")
    return judged.select("file_id", "path", result("license_id"), result("license"), result("score"), basis.alias("basis"),
                         F.when(is_own, F.col("folder")).otherwise(F.col("nearest.folder")).alias("folder"))
