"""Passages that an earlier document already has, found with suffix arrays.

A string of ``length`` bytes is repeated if it also starts in a document with
a smaller id. All strings of a corpus are too many to sort, so the work is cut
down and divided by content first, which loses none of them:

1. Each string is known by the smallest hash among its short grams. Equal
   strings have equal smallest grams, and neighbouring strings mostly share
   theirs. Grams are counted once over all documents; strings whose gram occurs
   in a single document cannot be repeated.
2. The stretches of text around the other grams go to the shard of their gram.
   Of equal stretches a task sends only the one of the smallest id: the others
   are repeated by it. Very common grams send each string by itself instead,
   spread by the hash of the whole string, so no shard has to hold them all.
3. A shard builds suffix arrays over its stretches with the difference-cover
   method and compares the leading bytes of neighbours. Each run of equal
   equal strings is repeated but for those in its smallest document.

Stretches, spans and texts travel packed: what a task sends to one shard goes as
compressed tables of many rows, which takes far less disk than single rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.hash_tables import HashTable, write_shard
from reelstats.llm.suffix_array import LONGEST, suffix_array
from reelstats.llm.text import mixed, text_runs, unused_names
from reelstats.session import run_folder

_GRAM = 20
_STEP = 64  # most strings that travel in one stretch
_COMMON = 5_000  # documents
_RUN_CHARS = 1 << 19
_SORTED = 1 << 18  # bytes in one suffix array, but for larger groups; short arrays stay in the processor's cache
_PACKED = 16 << 20  # bytes that a task holds before it sends them, one pack to a shard
_BUCKETS = 64  # fewest shards of texts and their spans
_FACTOR = 0x9E3779B97F4A7C15


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes, built up by doubling."""
    hashes, size = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while size * 2 <= width:
        h = hashes[size] if size & width else hashes.pop(size)
        hashes[size * 2] = h[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + h[size:]
        size *= 2
    out, done = hashes[size], size
    while done < width:
        size = 1 << (width - done).bit_length() - 1
        more = hashes[size][done:]
        out = out[: len(more)] * np.uint64(pow(_FACTOR, size, 1 << 64)) + more
        done += size
    out = (out ^ out >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class _Run:
    """The texts of a batch as one byte array, with runs of strings that share their smallest gram."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        texts = [t.encode("utf-8", "surrogatepass") if t else b"" for t in batch.column("text").to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(sizes) - sizes
        self.bytes = b"".join(texts)
        self.data = np.frombuffer(self.bytes, np.uint8)
        self.first = self.last = self.row = np.empty(0, np.int64)
        self.gram = np.empty(0, np.uint64)
        if len(self.data) < length:
            return
        gram = _smallest(window_hashes(self.data, _GRAM), length - _GRAM + 1)
        row = np.repeat(np.arange(len(texts)), sizes)[: len(gram)]
        inside = np.arange(len(gram)) + length <= (self.starts + sizes)[row]
        new = np.concatenate(([True], (gram[1:] != gram[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(gram))
        kept = inside[first]
        self.first, self.last = first[kept], last[kept]
        self.gram, self.row = gram[self.first], row[self.first]


def _shard_and_rest(gram: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """A gram's shard and 32 more of its bits; two grams taken for one only cause needless comparisons."""
    return ((gram >> np.uint64(32)) % np.uint64(shards)).astype(np.int64), (gram & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _pieces(first: np.ndarray, last: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges cut into pieces of at most ``step``: which range each piece is of, its start and its end."""
    count = -(-(last - first) // step)
    of = np.repeat(np.arange(len(count)), count)
    begin = first[of] + (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * step
    return of, begin, np.minimum(begin + step, last[of])


def _in_smaller(texts: pa.Array, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts a smaller document among them also has, and a number for each distinct text."""
    code = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    smallest = np.full(int(code.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, code, doc)
    return doc > smallest[code], code


def _packs(tables: Iterator[tuple[pa.RecordBatch, np.ndarray]], kind: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows ``shard, kind, rows``: the tables' rows by the shards given with them, many compressed together."""

    def packs() -> pa.RecordBatch:
        shard = np.concatenate([s for _, s in held])
        order = np.argsort(shard, kind="stable")
        rows = pa.Table.from_batches([b for b, _ in held]).take(pa.array(order)).combine_chunks()
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
        out = []
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as stream:
                stream.write_table(rows.slice(a, b - a))
            out.append(sink.getvalue().to_pybytes())
        columns = [pa.array(shard[order][cuts], pa.int64()), pa.array([kind] * len(out), pa.int32()), pa.array(out, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["shard", "kind", "rows"])

    held: list[tuple[pa.RecordBatch, np.ndarray]] = []
    size = 0
    for batch, shard in tables:
        if batch.num_rows:
            held.append((batch, shard))
            size += batch.nbytes
        if size > _PACKED:
            yield packs()
            held, size = [], 0
    if held:
        yield packs()


_PACKS = "shard long, kind int, rows binary"


def _unpacked(pack: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(pack.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)).read_all()


def _bucket(doc_id: pa.Array, text_key: pa.Array, buckets: int) -> np.ndarray:
    """The shard where a text meets its spans."""
    parts = (c.fill_null(0).to_numpy().view(np.uint64) for c in (doc_id, text_key))
    return (mixed(*parts) % np.uint64(buckets)).astype(np.int64)


def _count_grams(texts: DataFrame, length: int, shards: int, folder: str) -> None:
    """Write the table ``grams``: those that several documents have, and how many."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches, _RUN_CHARS):
            run = _Run(batch, length)
            order = np.lexsort((run.row, run.gram))
            gram, row = run.gram[order], run.row[order]
            once = np.concatenate((np.ones(min(1, len(gram)), bool), (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])))
            gram, counts = np.unique(gram[once], return_counts=True)
            shard, rest = _shard_and_rest(gram, shards)
            order = np.lexsort((rest, shard))
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(part):
                    blocks = [pa.array([x[part].astype(np.uint32).tobytes()], pa.binary()) for x in (rest, counts)]
                    yield pa.RecordBatch.from_arrays([pa.array([shard[part[0]]]), *blocks], ["shard", "grams", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        gram, counts = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table[c]]) for c in ("grams", "counts"))
        order = np.argsort(gram, kind="stable")
        gram, counts = gram[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
        gram, counts = gram[first], np.add.reduceat(counts, first)
        shared = counts > 1
        write_shard(folder, "grams", key[0].as_py(), gram[shared].astype(np.uint64), counts[shared][:, None])
        return pa.table({"shared": [int(shared.sum())]})

    blocks = texts.mapInArrow(grams, "shard long, grams binary, counts binary")
    blocks.groupBy("shard").applyInArrow(add, "shared long").agg(F.sum("shared")).collect()


def _shared_grams(stretches: list[bytes], length: int) -> np.ndarray:
    """The smallest gram of every stretch, which all of its strings share."""
    out = [np.empty(0, np.uint64)]
    for at in range(0, len(stretches), 4096):
        part = b"".join(stretch[:length] for stretch in stretches[at : at + 4096]) + bytes(_GRAM - 1)
        out.append(window_hashes(np.frombuffer(part, np.uint8), _GRAM).reshape(-1, length)[:, : length - _GRAM + 1].min(axis=1))
    return np.concatenate(out)


def _text_key(text: Column) -> Column:
    """Tells texts that share an id apart: their length and CRC-32, short as it goes with every stretch."""
    data = text.cast("string").cast("binary")
    return F.octet_length(data).cast("long") * (1 << 32) + F.crc32(data)


def _repeated_strings(key: np.ndarray, doc: np.ndarray, stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings also start in a stretch of a smaller document; no two are equal."""
    out = [np.zeros(len(stretch) - length + 1, bool) for stretch in stretches]
    order = np.argsort(key, kind="stable")
    batch: list[int] = []
    size = 0
    for group in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        own = group.tolist()
        if len(own) > 1 and max(len(stretches[i]) for i in own) > length:  # single strings differ, as no two stretches are equal
            more = sum(len(stretches[i]) + 1 for i in own)
            if more > LONGEST:
                _look_up(own, doc, stretches, length, out)
                continue
            if batch and size + more > _SORTED:
                _compare(batch, doc, stretches, length, out)
                batch, size = [], 0
            batch += own
            size += more
    if batch:
        _compare(batch, doc, stretches, length, out)
    return out


def _look_up(group: list[int], doc: np.ndarray, stretches: list[bytes], length: int, out: list[np.ndarray]) -> None:
    """Like ``_compare``, string by string: for a phrase that few documents repeat so often that no suffix array holds it."""
    smallest: dict[bytes, int] = {}
    for i in sorted(group, key=lambda i: doc[i]):
        for at in range(len(out[i])):
            out[i][at] = smallest.setdefault(stretches[i][at : at + length], doc[i]) < doc[i]


def _compare(batch: list[int], doc: np.ndarray, stretches: list[bytes], length: int, out: list[np.ndarray]) -> None:
    """Mark in ``out`` the strings of ``batch`` that a smaller document has, by their order in the suffix array."""
    sizes = np.array([len(stretches[i]) + 1 for i in batch])
    data = np.frombuffer(b"\0".join(stretches[i] for i in batch) + b"\0", np.uint8)
    starts = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(batch)), sizes)
    whole = np.arange(len(data)) - starts[of] + length < sizes[of]
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[whole[order]]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)
    same = np.concatenate([(prefixes[order[a + 1 : a + 65_537]] == prefixes[order[a : a + 65_536]][: len(order) - a - 1]).all(axis=1) for a in range(0, len(order), 65_536)])
    run = np.flatnonzero(np.concatenate(([True], ~same)))
    docs = doc[np.array(batch)][of[order]]
    smallest = np.repeat(np.minimum.reduceat(docs, run), np.diff(np.append(run, len(order))))
    for at in order[docs > smallest]:
        out[batch[of[at]]][at - starts[of[at]]] = True


def repeated_stretches(docs: DataFrame, buckets: int, length: int = 50) -> DataFrame:
    """``doc_id, text_key, start, end`` of repeated text in the rows of ``docs`` (``doc_id, text``), packed by ``_bucket``.

    Together the rows of a text cover the bytes of its UTF-8 form that lie in
    a repeated string of ``length`` bytes; they can overlap.
    ``text_key`` tells rows that share an id apart. Rows with a
    null id or text take no part, and a document does not repeat itself.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_key(F.col("text")).alias("text_key")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    gram_shards, shards = -(-size // (64 << 20)) or 1, -(-size // (8 << 20)) or 1
    folder = run_folder(docs.sparkSession, "shared-grams")
    _count_grams(texts, length, gram_shards, folder)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        table = HashTable(folder, "grams", gram_shards, 1)
        for batch in text_runs(batches, _RUN_CHARS):
            run = _Run(batch, length)
            home, rest = _shard_and_rest(run.gram, gram_shards)
            shared = table.find(rest.astype(np.uint64), home)[:, 0]
            ids, text_keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))

            def texts_of(begin: np.ndarray, end: np.ndarray) -> pa.Array:
                return pa.array([run.bytes[a:b] for a, b in zip(begin.tolist(), (end + length - 1).tolist())], pa.binary())

            kept = np.flatnonzero(shared > 1)
            of, begin, end = _pieces(run.first[kept], run.last[kept], _STEP)
            of = kept[of]
            sent = texts_of(begin, end)
            settled, _ = _in_smaller(sent, ids[run.row[of]])
            key = run.gram[of]
            single = (shared[of] > _COMMON) & ~settled
            if single.any():
                part, a, b = _pieces(begin[single], end[single], 1)
                alone = texts_of(a, b)
                of, begin, end = (np.concatenate((x[~single], y)) for x, y in ((of, of[single][part]), (begin, a), (end, b)))
                key = np.concatenate((key[~single], window_hashes(run.data, length)[a]))
                settled = np.concatenate((settled[~single], _in_smaller(alone, ids[run.row[of[len(of) - len(a) :]]])[0]))
                sent = pa.concat_arrays([sent.filter(pa.array(~single)), alone])
            # Repeated pieces that follow one another become one row.
            gone = np.flatnonzero(settled)[np.argsort(begin[settled])]
            head = np.flatnonzero(np.concatenate((np.ones(min(1, len(gone)), bool), begin[gone[1:]] != end[gone[:-1]])))
            end[gone[head]] = end[gone[np.append(head[1:], len(gone)) - 1]] if len(gone) else 0
            rows = np.concatenate((np.flatnonzero(~settled), gone[head]))
            of, begin, end, key, settled, sent = of[rows], begin[rows], end[rows], key[rows], settled[rows], sent.take(pa.array(rows))
            doc, start = ids[run.row[of]], begin - run.starts[run.row[of]]
            shard = np.where(settled, mixed(doc.astype(np.uint64)), key) % np.uint64(shards)
            sent = pc.if_else(pa.array(settled), pa.scalar(None, pa.binary()), sent)
            numbers = [pa.array(x) for x in (doc, text_keys[run.row[of]], start, end - begin + length - 1)]
            yield pa.RecordBatch.from_arrays([*numbers, sent], ["doc_id", "text_key", "start", "size", "stretch"]), shard.astype(np.int64)

    def compare(packs: pa.Table) -> pa.Table:
        spans = repeated(packs).combine_chunks().to_batches()
        found = _packs((batch, _bucket(batch["doc_id"], batch["text_key"], buckets)) for batch in spans)
        return pa.Table.from_batches(found, pa.schema([("shard", pa.int64()), ("kind", pa.int32()), ("rows", pa.binary())]))

    def repeated(packs: pa.Table) -> pa.Table:
        table = pa.concat_tables(map(_unpacked, packs["rows"]))
        waiting = table.filter(pc.is_valid(table["stretch"]))
        repeated, code = _in_smaller(waiting["stretch"].combine_chunks(), waiting["doc_id"].to_numpy())
        whole = [table.filter(pc.is_null(table["stretch"])), waiting.filter(pa.array(repeated))]
        settled = pa.concat_tables(whole).select(["doc_id", "text_key", "start", "size"])
        table, code = waiting.filter(pa.array(~repeated)), code[~repeated]
        _, first, of = np.unique(code, return_index=True, return_inverse=True)
        one = table.take(pa.array(first))
        strings = one["stretch"].to_pylist()
        distinct = _repeated_strings(_shared_grams(strings, length), one["doc_id"].to_numpy(), strings, length)
        found = [distinct[i] for i in of.tolist()]
        flags = np.concatenate([np.append(f, False) for f in found] or [np.empty(0, bool)]).view(np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], flags))))
        sizes = np.array([len(f) + 1 for f in found], np.int64)
        of = np.repeat(np.arange(len(found)), sizes)[edges[::2]]
        start = table["start"].to_numpy()[of] + edges[::2] - (np.cumsum(sizes) - sizes)[of]
        runs = [table[c].to_numpy()[of] for c in ("doc_id", "text_key")] + [start, edges[1::2] - edges[::2] + length - 1]
        both = pa.concat_tables([settled, pa.table(runs, settled.schema.names)])
        return both.set_column(3, "end", pc.add(both["start"], both["size"]))

    sent = texts.mapInArrow(lambda batches: _packs(stretches(batches)), _PACKS)
    return sent.groupBy("shard").applyInArrow(compare, _PACKS)


def _whole(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the characters that it covers only in part."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def without_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """``docs`` (``doc_id, text`` and any other columns) with what ``removed`` and ``kept`` say of each text.

    ``removed`` lists the maximal runs of bytes (``start``, ``end``) that lie in
    repeated strings of ``length`` bytes, in order, and ``kept`` is the rest of
    the UTF-8 text. Both are empty for a null text. A text whose id is null
    is kept whole. With ``whole_characters``, characters that a run covers only
    in part stay, so that ``kept`` is valid UTF-8. Columns that ``docs`` has
    under the new names are replaced.
    """
    own_id, own_key = unused_names(docs, "id", "key")
    keys = {own_id: F.col("doc_id").cast("long"), own_key: _text_key(F.col("text"))}
    texts = docs.drop("removed", "kept").withColumns(keys)
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = max(_BUCKETS, size // (64 << 20))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packs(((batch, _bucket(batch[own_id], batch[own_key], buckets)) for batch in batches), 1)

    packed = repeated_stretches(docs, buckets, length).unionByName(texts.mapInArrow(deal, _PACKS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, spans_of = None, {}
        for own_shard, kind, pack in (row for batch in batches for row in zip(*batch.columns)):
            if own_shard != shard:
                shard, spans_of = own_shard, defaultdict(list)
            table = _unpacked(pack)
            if kind.as_py() == 0:  # a shard's spans come before its texts
                for doc_id, text_key, start, end in zip(*(c.to_pylist() for c in table.columns)):
                    spans_of[doc_id, text_key].append((start, end))
                continue
            removed, kept = [], []
            for text, *key in zip(table["text"], table[own_id].to_pylist(), table[own_key].to_pylist()):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                runs: list[list[int]] = []
                for start, end in sorted(spans_of.get(tuple(key), ())):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(end, runs[-1][1])
                    else:
                        runs.append([start, end])
                if whole_characters:
                    runs = [[a, b] for a, b in (_whole(data, *run) for run in runs) if a < b]
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            found = table.drop_columns([own_id, own_key]).append_column("removed", pa.array(removed, spans_type))
            yield from found.append_column("kept", pa.array(kept, pa.binary())).to_batches()

    added = StructType.fromDDL("removed array<struct<start:bigint,end:bigint>>, kept binary")
    schema = StructType(texts.drop(own_id, own_key).schema.fields + added.fields)
    return packed.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(cut, schema)
