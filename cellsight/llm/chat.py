"""Chat transcripts as token ids, with a loss mask over what the assistant says.

Each turn becomes ``<|turn|> role <|text|> content <|end|>``. The three marks are
reserved ids beyond the tokenizer's vocabulary, spliced between separately encoded
segments, so content can never produce them. For readers of the plain text, control
strings inside a role or content are escaped: a backslash goes after their ``<`` or
``[``, and one more where a backslash already stands there, so it can be undone.

Turns are encoded where they lie. Only then are they brought together by
conversation and sorted by turn; offsets come from running sums, and a conversation
is read back as a stream, so its length does not matter to a task's memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Control strings of common chat templates. Each starts with "<" or "[".
CONTROL = (*MARKS, "<s>", "</s>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile(r"([<\[])(\\*)(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")")
# Pieces that byte-level vocabularies of this kind are trained on.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def encoding(ranks_file: str):
    """The byte-level tokenizer of a rank file; the marks follow its last id."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def format_chats(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per turn: its ids, and where it and its loss part stand in the conversation.

    ``turns`` has conv_id, turn, role and text; other columns are dropped. ``token_from``
    is the turn's first token in its conversation, and tokens from ``loss_from`` up to
    ``loss_to`` bear loss (nowhere if the role is not ``assistant``). A null role or text
    is an empty one; turns with equal numbers are ordered by role and text; a null
    conv_id is a conversation of its own. An empty table gives an empty result. The
    tokenizer file must lie under the same path on every executor.
    """
    ranks_file = ranks_path(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_file)
        turn_id, text_id, end_id = (tokenizer.max_token_value + 1 + i for i in range(3))
        for batch in batches:
            ids, head, body = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                opening = [turn_id, *tokenizer.encode_ordinary(escape(role)), text_id]
                content = tokenizer.encode_ordinary(escape(text))
                ids.append(np.array([*opening, *content, end_id], dtype="i4"))
                head.append(len(opening))
                body.append(len(content))
            offsets = np.cumsum([0, *map(len, ids)]).astype("i4")
            flat = np.concatenate(ids) if ids else np.empty(0, "i4")
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv_id", "turn", "role", "text_hash")),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(head, pa.int64()),
                 pa.array(body, pa.int64())], ["conv_id", "turn", "role", "text_hash", "ids", "head", "body"])

    encoded = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            encode, "conv_id long, turn long, role string, text_hash long, ids array<int>, head long, body long")
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text_hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("_end") - F.size("ids")
    loss_from = start + F.col("head")
    return encoded.withColumn("_end", F.sum(F.size("ids").cast("long")).over(earlier)).select(
        "conv_id", "turn", "role", "ids", loss_from.alias("loss_from"),
        (loss_from + F.when(F.col("role") == "assistant", F.col("body")).otherwise(0)).alias("loss_to"),
        start.alias("token_from"))


def read_back(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per conversation, digests of what its ids say: all turns, the text under the loss mask, the length.

    Roles and texts are recovered from the ids alone. The rows of a conversation pass
    by in order, and only running digests are kept.
    """
    ranks_file = ranks_path(tokenizer_dir)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_file)
        mark = tokenizer.max_token_value + 1
        out: list[tuple] = []
        conv, state = None, None

        def closed() -> tuple:
            return (conv, state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(),
                    state["chars"])

        for batch in batches:
            lists = batch["ids"]
            flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            columns = (batch[c].to_pylist() for c in ("conv_id", "token_from", "loss_from", "loss_to"))
            for i, (conv_id, first, loss_from, loss_to) in enumerate(zip(*columns)):
                if state is None or conv_id != conv:
                    if state is not None:
                        out.append(closed())
                    conv, state = conv_id, {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(),
                                            "loss_chars": 0, "chars": 0}
                ids = flat[offsets[i]:offsets[i + 1]]
                at = np.flatnonzero(ids >= mark)
                role, text = (tokenizer.decode(ids[a + 1:b].tolist()) for a, b in zip(at, at[1:]))
                state["turns"] += 1
                state["all"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                loss = unescape(tokenizer.decode(ids[loss_from - first:loss_to - first].tolist()))
                state["loss"].update(loss.encode())
                state["loss_chars"] += len(loss)
                state["chars"] += len(role) + len(text) + sum(map(len, MARKS))
            if len(out) >= 4096:
                yield as_batch(out)
                out = []
        if state is not None:
            out.append(closed())
        yield as_batch(out)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                           "formatted_chars"])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "token_from")
            .select("conv_id", "ids", "token_from", "loss_from", "loss_to")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
