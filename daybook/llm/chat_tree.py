"""Format conversations for training, so that turns which several of them begin with are written once.

Conversations are sorted by their turns. That is the depth-first order of their
prefix tree: each conversation shares its first turns with the one before it and
adds only the rest. Its row holds the token ids it adds, which of them count for
the loss, the position id of the first, and the intervals of the stream, written
earlier, that these tokens attend to besides themselves. Each shard of the sorted
order has a stream of its own, so a popular opening turn is spread over shards.

Markup: ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts,
also those of other common layouts, get a backslash behind their first
character, one more if there are some already; reading back removes it.

Rules: turns are ordered by number, then role and text. Null roles and texts
count as empty. Rows without a conv_id form one conversation. Texts of the role
``assistant`` count for the loss. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LEARNED_ROLE = "assistant"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

_CONTROL = r"(?=\||/?s>|/?INST\])"
_WRITE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_READ = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_PARSED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
#: How the vocabulary's own tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPAN = "array<struct<begin: long, end: long>>"
ROWS = f"shard int, number long, conv_id long, position long, begin long, ids array<int>, loss {SPAN}, attends {SPAN}"


def escape(text: str) -> str:
    return _WRITE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _READ.sub(r"\1\2", text)


@cache
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans as rows, those that touch made one."""
    out: list[dict[str, int]] = []
    for begin, end in spans:
        if out and out[-1]["end"] == begin:
            out[-1]["end"] = end
        elif end > begin:
            out.append({"begin": begin, "end": end})
    return out


_SPAN = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
_SCHEMA = pa.schema([("shard", pa.int32()), ("number", pa.int64()), ("conv_id", pa.int64()), ("position", pa.int64()), ("begin", pa.int64()), ("ids", pa.list_(pa.int32())), ("loss", _SPAN), ("attends", _SPAN)])


def _written(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoding(vocabulary).encode_ordinary, TaskContext.get().partitionId()
        path: list[tuple[tuple[str, str], int, int]] = []  # a turn, and the stream interval of its tokens
        stream = number = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(first, 256).to_pylist():
                    turns = [(t["role"] or "", t["text"] or "") for t in row["turns"]]
                    shared = 0
                    while shared < min(len(turns), len(path)) and turns[shared] == path[shared][0]:
                        shared += 1
                    del path[shared:]
                    out = {"shard": shard, "number": number, "conv_id": row["conv_id"], "begin": stream, "ids": [], "loss": []}
                    out |= {"position": sum(e - b for _, b, e in path), "attends": _joined([(b, e) for _, b, e in path])}
                    for role, text in turns[shared:]:
                        head, body = encode(TURN + escape(role) + TEXT), encode(escape(text))
                        ids = [*head, *body, *encode(END)]
                        if role == LEARNED_ROLE:
                            at = len(out["ids"]) + len(head)
                            out["loss"].append({"begin": at, "end": at + len(body)})
                        out["ids"] += ids
                        path.append(((role, text), stream, stream + len(ids)))
                        stream += len(ids)
                    rows.append(out)
                    number += 1
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return run


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows, in depth-first order within each shard."""
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(F.coalesce(t.role, F.lit("")), F.coalesce(t.text, F.lit(""))))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.drop("path").mapInArrow(_written(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), ROWS)


def _cut(path: list[tuple[int, list[int], set[int]]], spans: list[dict[str, int]]) -> list[tuple[int, list[int], set[int]]]:
    """The parts of the stream that lie in the given intervals. A part: its begin, ids and the places that count for the loss."""
    out = []
    for begin, ids, loss in path:
        for s in spans:
            low, high = max(begin, s["begin"]), min(begin + len(ids), s["end"])
            if low < high:
                out.append((low, ids[low - begin : high - begin], {i - (low - begin) for i in loss if low <= begin + i < high}))
    return out


def _learned_texts(ids: list[int], loss: set[int], decode) -> Iterator[str]:
    run: list[int] = []
    for i in sorted(loss):
        if run and i != run[-1] + 1:
            yield decode([ids[k] for k in run])
            run = []
        run.append(i)
    if run:
        yield decode([ids[k] for k in run])


def _read(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, shard, path = encoding(vocabulary).decode, None, []
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                path = _cut(path, row["attends"]) if row["shard"] == shard else []
                shard = row["shard"]
                path.append((row["begin"], row["ids"], {i for s in row["loss"] for i in range(s["begin"], s["end"])}))
                ids, loss = [], set()
                for _, part, learned in path:
                    loss |= {len(ids) + i for i in learned}
                    ids += part
                text = decode(ids)
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in _PARSED.findall(text)]
                learned_text = "".join(unescape(t) for t in _learned_texts(ids, loss, decode))
                rows.append({"conv_id": row["conv_id"], "turns": turns, "learned": learned_text, "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, _CONVERSATION)

    return run


_CONVERSATION = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string()), ("formatted_chars", pa.int64())])


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations in formatted rows: their turns, the text that counts for the loss and the formatted length."""
    ordered = formatted.repartition("shard").sortWithinPartitions("shard", "number")
    return ordered.mapInArrow(
        _read(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)),
        "conv_id long, turns array<struct<role: string, text: string>>, learned string, formatted_chars long",
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted form: digests of its turns and of the text under the loss mask."""
    read = read_conversations(format_conversations(turns))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
