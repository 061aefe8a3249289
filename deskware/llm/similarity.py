"""Exact Jaccard join of word shingles through a token-group matrix.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  The join runs in these steps:

1. Every text becomes a set of hashed shingles; equal sets count once.
   Shingles that very many sets hold are counted on the way.
2. Shingles are dealt over tasks by hash, where those found in a single set
   drop out.  The very common ones are known to be shared, so each of their
   occurrences goes its own way and none of them fills a task.  A set whose
   shared shingles can't reach the threshold has no partner and drops out too.
3. Similar sets, those with the same smallest shared shingle, form groups of
   bounded size.  The token-group matrix lists which groups hold a shingle;
   only the rarest shingles of a set need to be looked up, since linked sets
   must have one of them in common.
4. A set is bounded against a group by its overlap with the union of the
   group's shingles, and only groups that pass are opened and compared.

Links inside one task are reduced to a spanning star before they leave it, so
groups of copies never turn into all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskware.llm.tables import prepare_workers, stored
from deskware.operators.components import connected_components

WORDS = 5
# Shingles of one part, shingles a task packs at once, and sets in one group.
PART_TOKENS = 2_000_000
PACKED_TOKENS = 1_000_000
GROUP_SETS = 256
# A shingle is common when this many sets hold it, and at least one in so many of all shingles: the
# second bound keeps the list of common ones, which every task gets, below that many entries.
COMMON_SETS = 10_000
COMMON_LIST = 1_000_000
# Sets of one pack that must hold a shingle for it to be counted.
COUNTED_SETS = 4
_BASE = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_short_powers = lru_cache(2)(_powers)


def _power_table(size: int, base: int) -> np.ndarray:
    """Powers 0 to ``size - 1``; only the table for texts up to 64 KB is kept."""
    return _short_powers(1 << 16, base)[:size] if size <= 1 << 16 else _powers(size, base)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles, A-Z in lower case.

    A text with fewer words has one shingle of all its words, a text without words none.
    """
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    points = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = (points != 32) & ((points < 9) | (points > 13))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # A word's hash is a polynomial in its bytes, read off running sums over the whole text.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _power_table(len(raw), _BASE), out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _power_table(len(raw), pow(_BASE, -1, 1 << 64))[starts]
                   + (ends - starts).astype(np.uint64))
    out = np.zeros(max(1, len(words) - WORDS + 1), dtype=np.uint64)
    for k in range(min(WORDS, len(words))):
        out = _mixed(out * np.uint64(3) + words[k:k + len(out)])
    return np.unique(out)


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The set of each text, and rows of token and holders for tokens that several sets of a pack hold."""
    pack: dict[int, np.ndarray] = {}
    for batch in batches:
        found = [shingles(t) for t in batch["text"]]
        ids = [_set_id(s) if len(s) else None for s in found]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in found],
                            "set_id": pd.array(ids, dtype="Int64"), "token": None, "holders": None})
        pack.update((i, s) for i, s in zip(ids, found) if i is not None)
        if sum(map(len, pack.values())) >= PACKED_TOKENS:
            yield _counted(pack)
            pack = {}
    if pack:
        yield _counted(pack)


def _counted(pack: dict[int, np.ndarray]) -> pd.DataFrame:
    tokens, holders = np.unique(np.concatenate(list(pack.values())), return_counts=True)
    often = holders >= COUNTED_SETS
    return pd.DataFrame({"doc_id": None, "n_shingles": None, "set_id": None,
                         "token": tokens[often].view(np.int64), "holders": holders[often]})


def _sliced(tokens: np.ndarray, owner: np.ndarray, sets: np.ndarray, sizes: np.ndarray, place: np.ndarray,
            places: int, extra: np.ndarray | None = None) -> pd.DataFrame:
    """Pack tokens with their owners into one row per place they are sent to."""
    order = np.lexsort((owner, place))
    tokens, owner, place = tokens[order], owner[order], place[order]
    new = np.flatnonzero(np.diff(place * len(sets) + owner, prepend=-1))
    counts = np.diff(new, append=len(tokens)).astype("<u4")
    rows = {"place": [], "sets": [], "sizes": [], "counts": [], "tokens": [], "extra": []}
    cuts = np.searchsorted(place, np.arange(places + 1))
    runs = np.searchsorted(new, cuts)
    for p in np.flatnonzero(np.diff(cuts)):
        at, run = slice(cuts[p], cuts[p + 1]), slice(runs[p], runs[p + 1])
        own = owner[new[run]]
        rows["place"].append(p)
        rows["sets"].append(sets[own].tobytes())
        rows["sizes"].append(sizes[own].astype("<u4").tobytes())
        rows["counts"].append(counts[run].tobytes())
        # Six bytes tell tokens apart within a part.
        rows["tokens"].append(tokens[at].tobytes() if extra is not None
                              else tokens[at].view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
        rows["extra"].append(b"" if extra is None else extra[order[at]].astype("<u4").tobytes())
    return pd.DataFrame(rows)


SLICE_SCHEMA = "place int, sets binary, sizes binary, counts binary, tokens binary, extra binary"


def _joined(column: pd.Series, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=dtype)


def _by_token(parts: int, common: Broadcast):
    """Deal the distinct sets of a task's texts out by token, common tokens by token and set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        held: list[np.ndarray] = []
        ids: list[int] = []
        waiting = 0
        for batch in batches:
            for text in batch["text"]:
                tokens = shingles(text)
                if not len(tokens) or (own := _set_id(tokens)) in seen:
                    continue
                seen.add(own)
                held.append(tokens)
                ids.append(own)
                waiting += len(tokens)
                if waiting >= PACKED_TOKENS:
                    yield from packed(held, ids)
                    held, ids, waiting = [], [], 0
        if held:
            yield from packed(held, ids)

    def packed(held: list[np.ndarray], ids: list[int]) -> Iterator[pd.DataFrame]:
        sizes = np.array([len(t) for t in held])
        sets = np.array(ids, dtype="<i8")
        tokens = np.concatenate(held)
        owner = np.repeat(np.arange(len(held)), sizes)
        place = (tokens >> np.uint64(48)) % np.uint64(parts)
        known, holders = common.value
        if len(known):
            at = np.searchsorted(known, tokens)
            at[at == len(known)] = 0
            often = known[at] == tokens
            own, top = owner[often], place[often]
            spread = _mixed(tokens[often] ^ sets.view("<u8")[own]) % np.uint64(parts)
            yield _sliced(_renamed(tokens[often], top), own, sets, sizes, spread.astype(np.int64), parts,
                          holders[at[often]])
            tokens, owner, place = tokens[~often], owner[~often], place[~often]
        yield _sliced(tokens, owner, sets, sizes, place.astype(np.int64), parts)

    return run


def _renamed(tokens: np.ndarray, place: np.ndarray | np.uint64) -> np.ndarray:
    """Tokens under the name that they have after their part: six of their bytes and the part."""
    return (tokens & np.uint64((1 << 48) - 1)) | (place << np.uint64(48))


def _shared(parts: int):
    """Of one part, keep the tokens found in several sets and send them back to their sets."""

    def run(slices: pd.DataFrame) -> pd.DataFrame:
        sets, first = np.unique(_joined(slices["sets"], "<i8"), return_index=True)
        sizes = _joined(slices["sizes"], "<u4")[first]

        def once(part: pd.DataFrame, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Tokens in order with their owners, and where they stood; a set may come from several tasks."""
            owner = np.repeat(np.searchsorted(sets, _joined(part["sets"], "<i8")), _joined(part["counts"], "<u4"))
            order = np.lexsort((owner, tokens))
            tokens, owner = tokens[order], owner[order]
            new = np.ones(len(tokens), dtype=bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
            return tokens[new], owner[new], order[new]

        known = slices["extra"].map(len) > 0
        often, often_owner, at = once(slices[known], _joined(slices["tokens"][known], "<u8"))
        often_holders = _joined(slices["extra"][known], "<u4")[at]

        rest = slices[~known]
        low = np.zeros((sum(map(len, rest["tokens"])) // 6, 8), dtype=np.uint8)
        low[:, :6] = _joined(rest["tokens"], "u1").reshape(-1, 6)
        tokens, owner, _ = once(rest, low.view("<u8").ravel())
        start = np.flatnonzero(np.diff(tokens, prepend=tokens[:1] + np.uint64(1)))
        holders = np.diff(start, append=len(tokens))
        holders = np.repeat(holders, holders)
        keep = holders > 1
        tokens = np.append(_renamed(tokens[keep], np.uint64(slices["place"].iloc[0])), often)
        owner = np.append(owner[keep], often_owner)
        return _sliced(tokens, owner, sets, sizes, (sets % parts)[owner], parts, np.append(holders[keep], often_holders))

    return run


def _candidates(percent: int):
    """Of the sets sent to one place, keep those whose shared tokens can reach the threshold."""

    def run(slices: pd.DataFrame) -> pd.DataFrame:
        sets = _joined(slices["sets"], "<i8")
        counts = _joined(slices["counts"], "<u4")
        owner = np.repeat(sets, counts)
        size = np.repeat(_joined(slices["sizes"], "<u4"), counts).astype(np.int64)
        tokens, holders = _joined(slices["tokens"], "<u8"), _joined(slices["extra"], "<u4")
        order = np.lexsort((tokens, holders, owner))
        owner, size, tokens = owner[order], size[order], tokens[order]
        start = np.flatnonzero(np.diff(owner, prepend=owner[:1] - 1))
        rows = []
        for a, b in zip(start, np.append(start[1:], len(owner))):
            need = -(-percent * size[a] // 100)  # tokens that any partner has in common with this set
            if b - a >= need:
                rows.append((int(owner[a]), int(size[a]), int(tokens[a:b].min()), int(b - a - need + 1),
                             tokens[a:b].tobytes()))
        return pd.DataFrame(rows, columns=["set_id", "size", "anchor", "probes", "tokens"])

    return run


def _probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the token-group matrix: the rarest tokens of each set and the set's group."""
    for batch in batches:
        tokens = [np.frombuffer(t, "<i8", count=p) for t, p in zip(batch["tokens"], batch["probes"])]
        if tokens:
            yield pd.DataFrame({"token": np.concatenate(tokens),
                                "group": np.repeat(batch["group"].to_numpy(), batch["probes"].to_numpy())}
                               ).drop_duplicates()


class _Group:
    """An opened group: the union of its tokens, each with the members that hold it."""

    def __init__(self, members: pd.DataFrame, percent: int):
        self.percent = percent
        self.ids = members["set_id"].to_numpy()
        self.sizes = members["size"].to_numpy(np.int64)
        self.copies = members["copies"].to_numpy(np.int64)
        held = [np.frombuffer(t, "<i8") for t in members["tokens"]]
        tokens = np.concatenate(held)
        owner = np.repeat(np.arange(len(held)), [len(t) for t in held])
        order = np.argsort(tokens, kind="stable")
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))
        self.owner = owner[order]
        self.links = np.zeros(len(held), dtype=np.int64)
        self.label = np.arange(len(held))
        for i, t in enumerate(held):
            near = self.near(t, self.sizes[i])
            near = near[near != i]
            self.links[i] = self.copies[near].sum()
            joined = np.isin(self.label, self.label[np.append(near, i)])
            self.label[joined] = self.label[joined].min()

    def near(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Members that link with a set; none when its overlap with the union can't be enough."""
        at = np.searchsorted(self.union, tokens)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == tokens]
        if len(at) * (100 + self.percent) < self.percent * (size + self.sizes.min()):
            return np.empty(0, dtype=np.int64)
        lengths = self.ends[at] - self.starts[at]
        spread = np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.owner[spread], minlength=len(self.ids))
        return np.flatnonzero(100 * common >= self.percent * (size + self.sizes - common))


def _compared(percent: int):
    """Open each group once and compare the sets sent to it, which follow its members in the input."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members: list[pd.DataFrame] = []
        host, group = None, None
        for batch in batches:
            rows: list[tuple] = []
            for (place, guest), part in batch.groupby(["host", "guest"], sort=False):
                if place != host:
                    rows += closed(members, group)
                    host, group, members = place, None, []
                if not guest:
                    members.append(part)
                    continue
                group = group or _Group(pd.concat(members), percent)
                for own, size, copies, tokens in zip(part["set_id"], part["size"], part["copies"], part["tokens"]):
                    near = group.near(np.frombuffer(tokens, "<i8"), size)
                    if len(near):
                        group.links[near] += copies
                        _, first = np.unique(group.label[near], return_index=True)
                        rows.append((own, group.ids[near[first[0]]], group.copies[near].sum()))
                        rows += [(own, group.ids[near[i]], 0) for i in first[1:]]
            yield table(rows)
        yield table(closed(members, group))

    def closed(members: list[pd.DataFrame], group: _Group | None) -> list[tuple]:
        if not members:
            return []
        group = group or _Group(pd.concat(members), percent)
        return [(own, group.ids[label], links)
                for own, label, links in zip(group.ids, group.label, group.links) if links]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["set_id", "mate", "links"]).astype("int64")

    return run


def common_tokens(counts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common tokens in order, with about how many sets hold each.

    ``counts`` (token, holders) comes from packs of ``total`` tokens in all,
    so that at most ``COMMON_LIST`` tokens can pass.
    """
    least = max(COMMON_SETS, -(-total // COMMON_LIST))
    found = (counts.groupBy("token").agg(F.sum("holders").alias("holders")).where(F.col("holders") >= least)
             .toPandas().astype("int64"))
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.minimum(found["holders"].to_numpy()[order], (1 << 32) - 1).astype("<u4")


def linked_sets(texts: DataFrame, sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``set_id``, ``mate`` and ``links``: enough links to connect all linked sets, and counts adding up to all.

    ``texts`` has the column text, ``sets`` one row per distinct set (set_id,
    n_shingles, copies), ``counts`` what is known of common tokens (token, holders).
    """
    distinct, total = (n or 0 for n in sets.agg(F.sum("n_shingles"), F.sum(F.col("n_shingles") * F.col("copies"))).first())
    parts = int(min(1 << 15, max(1, -(-distinct // PART_TOKENS))))
    common = texts.sparkSession.sparkContext.broadcast(common_tokens(counts, total))
    shared = (texts.select("text").mapInPandas(_by_token(parts, common), SLICE_SCHEMA)
              .groupBy("place").applyInPandas(_shared(parts), SLICE_SCHEMA))
    found = stored(shared.groupBy("place").applyInPandas(
        _candidates(percent), "set_id long, size int, anchor long, probes int, tokens binary"), "join-candidates")

    crowd = found.groupBy("anchor").agg(F.ceil(F.count("*") / GROUP_SETS).alias("pieces"))
    grouped = stored(found.join(crowd, "anchor").join(sets.select("set_id", "copies"), "set_id").select(
        "set_id", "size", "copies", "probes", "tokens",
        F.xxhash64("anchor", F.pmod("set_id", "pieces")).alias("group")), "join-groups")

    matrix = grouped.select("group", "probes", "tokens").mapInPandas(_probes, "token long, group long").distinct()
    meeting = (matrix.alias("x").join(matrix.alias("y"), "token").where("x.group < y.group")
               .select(F.col("x.group").alias("x"), F.col("y.group").alias("y")).distinct())
    # Either group of a pair may be the one that is opened, so that no group hosts all its partners.
    swap = F.xxhash64("x", "y") % 2 == 0
    visits = meeting.select(F.when(swap, F.col("x")).otherwise(F.col("y")).alias("host"),
                            F.when(swap, F.col("y")).otherwise(F.col("x")).alias("group"))
    columns = ["host", "guest", "set_id", "size", "copies", "tokens"]
    guests = grouped.join(visits, "group").withColumn("guest", F.lit(True)).select(columns)
    hosts = grouped.withColumn("host", F.col("group")).withColumn("guest", F.lit(False)).select(columns)
    return (hosts.unionByName(guests).repartition("host").sortWithinPartitions("host", "guest")
            .mapInPandas(_compared(percent), "set_id long, mate long, links long"))


def joined(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, n_links.

    Documents link when 100 x common shingles >= ``percent`` x all shingles of
    both.  ``component_id`` is the smallest doc_id reachable over links, the
    document itself included; ``n_links`` counts the documents it links with.
    A text that is NULL or has no word has no shingles and no links.  The
    result is exact up to collisions of 54-bit shingle hashes.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    found = stored(texts.mapInPandas(
        _sets, "doc_id long, n_shingles long, set_id long, token long, holders long"), "join-sets")
    counts = found.where("token is not null").select("token", "holders")
    of_docs = found.where("token is null").select("doc_id", "n_shingles", "set_id")
    sets = (of_docs.where("set_id is not null").groupBy("set_id")
            .agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"), F.min("doc_id").alias("low")))
    links = stored(linked_sets(texts, sets, counts, percent), "join-links")
    components = connected_components(links.select("set_id", "mate"))
    named = (sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
             .join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = named.join(lowest, "component").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (of_docs.join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
