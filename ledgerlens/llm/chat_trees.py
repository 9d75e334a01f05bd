r"""Format conversations for training so that shared opening turns are stored once.

Conversations that begin with the same turns share a path in a prefix tree.
The tree is written depth-first as one stream of tokens, each turn once. Every
turn carries the position of its first token within its conversation and the
intervals of the stream that hold its ancestors, so a model attends to its own
history and to no neighbouring branch.

A turn belongs to the lowest conv_id that contains it. A conversation thus
owns an unbroken tail of its turns, which follows its parent in the stream or
starts a new branch. Branches sort by the path of owners, deepest branch first,
which is the depth-first order; the tree is never gathered in one place.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside roles and texts get a backslash after their first character,
``<\|im_end|>``, and strings that already look like that get one more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved
from ledgerlens.llm.packing import load_encoder, text_encoder, vocabulary_file
from ledgerlens.operators.ranking import global_running_sum

OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Marks of this and of other common chat templates.
CONTROL_STRINGS = (OPEN, MIDDLE, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_TAILS = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = re.compile(f"{re.escape(OPEN)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(CLOSE)}", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row per turn with ``node``, a hash of the conversation up to and including it.

    Rows are ordered by turn, then role, then text; repeated rows stay. A null
    role or text is empty. Rows without a conv_id belong to no conversation.
    """
    talks = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(
        F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    nodes = F.aggregate(
        "turns", F.array().cast("array<string>"),
        lambda path, turn: F.concat(path, F.array(F.md5(F.concat(
            F.coalesce(F.get(path, F.size(path) - 1), F.lit("")),
            F.md5(turn["role"]), F.md5(turn["text"]))))))
    return (talks.withColumn("nodes", nodes)
            .select("conv_id", F.posexplode(F.arrays_zip("nodes", "turns")).alias("depth", "at"))
            .select("conv_id", "depth", F.col("at.nodes").alias("node"),
                    F.col("at.turns.role").alias("role"), F.col("at.turns.text").alias("text")))


def encode_turns(nodes: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each turn; ``loss_start`` to ``loss_stop`` are those to learn from.

    Marks and text are encoded apart, so the mask falls on token borders.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = text_encoder(vocabulary, added_tokens=False)
        for batch in batches:
            tokens, sizes, starts, stops = [], [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                head, body = ids(OPEN + escape(role) + MIDDLE), ids(escape(text))
                all_ids = [*head, *body, *ids(CLOSE)]
                tokens.append(np.array(all_ids, "<u4").tobytes())
                sizes.append(len(all_ids))
                starts.append(len(head))
                stops.append(len(head) + len(body) * (role == LEARNED_ROLE))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["owner"], pa.array(tokens, pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (sizes, starts, stops))],
                names=["node", "owner", "tokens", "n_tokens", "loss_start", "loss_stop"])

    return nodes.select("node", "owner", "role", "text").mapInArrow(
        encode, "node string, owner long, tokens binary, n_tokens long, loss_start long, loss_stop long")


def build_stream(turns: DataFrame, vocabulary: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The token stream of all conversations, and where each conversation lies in it.

    The stream has one row per different turn path: ``start`` (offset of its
    first token), ``tokens`` (little-endian unsigned 32-bit ids), ``n_tokens``,
    ``position`` (position id of the first token), ``loss_start`` and
    ``loss_stop`` (within the row), and ``ancestors`` (stream intervals that
    its tokens attend to, besides the row itself). The second table has
    conv_id and ``starts``, the stream rows of its turns in order.
    """
    paths = saved(turn_paths(turns))
    owners = paths.groupBy("node").agg(F.min("conv_id").alias("owner"))
    owned = paths.join(owners.withColumnRenamed("node", "_node"),
                       (F.col("node") == F.col("_node")) & (F.col("conv_id") == F.col("owner")))
    encoded = saved(encode_turns(owned, vocabulary or vocabulary_file()))

    on_path = paths.select("conv_id", "depth", "node").join(
        encoded.select("node", "owner", "n_tokens"), "node")
    talks = on_path.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("depth", "owner", "n_tokens", "node"))).alias("path"))
    # a branch is named by how deep it leaves its parent and by its owner
    branch = F.expr("transform(filter(path, (t, i) -> i = 0 or t.owner != path[i - 1].owner), "
                    "t -> struct(-t.depth as up, t.owner as owner))")
    positions = F.expr("aggregate(path, array(0L), (sums, t) -> "
                       "concat(sums, array(sums[size(sums) - 1] + t.n_tokens)))")
    tails = (talks.where(F.expr("path[size(path) - 1].owner = conv_id"))
             .select("conv_id", branch.alias("branch"), F.arrays_zip(
                 F.col("path"), positions.alias("position")).alias("turns"))
             .select("conv_id", "branch", F.explode("turns").alias("t"))
             .where(F.col("t.path.owner") == F.col("conv_id"))
             .select("branch", F.col("t.path.depth").alias("depth"), F.col("t.path.node").alias("node"),
                     F.col("t.path.n_tokens").alias("size"), F.col("t.position").alias("position")))
    placed = saved(global_running_sum(tails, [F.col("branch").asc(), F.col("depth").asc()],
                                      "size", "stop")
                   .select("node", "position", (F.col("stop") - F.col("size")).alias("start"), "stop"))

    located = paths.select("conv_id", "depth", "node").join(
        placed.select("node", "start", "stop"), "node")
    conversations = saved(located.groupBy("conv_id").agg(F.sort_array(
        F.collect_list(F.struct("depth", "start", "stop"))).alias("turns")))
    # neighbouring turns of a path that touch in the stream form one interval
    merged = F.expr(
        "aggregate(turns, cast(array() as array<struct<start: bigint, stop: bigint>>), (spans, t) -> "
        "if(size(spans) > 0 and get(spans, size(spans) - 1).stop = t.start, "
        "concat(slice(spans, 1, size(spans) - 1), "
        "array(struct(get(spans, size(spans) - 1).start as start, t.stop as stop))), "
        "concat(spans, array(struct(t.start as start, t.stop as stop)))))")
    spans = conversations.select(F.col("conv_id").alias("owner"), merged.alias("spans"))
    ancestors = F.expr("transform(filter(spans, s -> s.start < start), "
                       "s -> struct(s.start as start, least(s.stop, start) as stop))")
    stream = encoded.join(placed, "node").join(spans, "owner").select(
        "start", "tokens", "n_tokens", "position", "loss_start", "loss_stop",
        ancestors.alias("ancestors"))
    return stream, conversations.select("conv_id", F.col("turns.start").alias("starts"))


def read_conversations(stream: DataFrame, conversations: DataFrame,
                       vocabulary: str | None = None) -> DataFrame:
    """Decode conversations from the stream: formatted text, turns and learned text."""
    vocabulary = vocabulary or vocabulary_file()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)

        def text(ids: np.ndarray) -> str:
            return encoder.decode_bytes(ids.tolist()).decode()

        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            formatted, turns, learned = [], [], []
            for parts in batch["parts"].to_pylist():
                rows = [(np.frombuffer(p["tokens"], "<u4"), p["loss_start"], p["loss_stop"])
                        for p in parts]
                formatted.append("".join(text(ids) for ids, _, _ in rows))
                turns.append([{"role": r, "text": t} for r, t in parse_turns(formatted[-1])])
                learned.append("".join(unescape(text(ids[a:b])) for ids, a, b in rows))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(formatted, pa.string()), pa.array(turns, pa.list_(turn)),
                 pa.array(learned, pa.string())], names=["conv_id", "formatted", "turns", "learned"])

    wanted = conversations.select("conv_id", F.posexplode("starts").alias("depth", "start"))
    parts = wanted.join(stream.select("start", "tokens", "loss_start", "loss_stop"), "start")
    return parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "depth", "tokens", "loss_start", "loss_stop"))).alias("parts")).mapInArrow(
        decode, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, "
                "learned string")


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Sizes and checksums of every conversation as read back from the token stream.

    One row per conv_id. An empty table gives no rows.
    """
    read = read_conversations(*build_stream(turns, vocabulary), vocabulary)
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
