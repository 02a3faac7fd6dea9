r"""Chat conversations as training text with a loss mask.

A message is a list of typed parts. Each kind of part has its own visitor: text
is written out, while an image, a recording or a document leaves a
placeholder, in order, and is recorded with its reference and the number of
tokens that the model will put in its place.

A turn reads ``<|turn|>role<|says|>text<|end|>`` and a line end. Inside roles
and texts every ``<|`` gets a backslash, ``<\|``, and one that has backslashes
already gets one more, so no text can imitate the template and all texts can
be restored exactly. ``<|text|>`` stands between neighbouring text parts, which
could otherwise form a mark together.

The result has one row per turn, and a conversation's text is its turns in
order. So a conversation may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# Tokens that stand for attachments: one per square of PATCH pixels, per second of sound and per page.
PATCH, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512
ATTACHMENTS = ("image", "audio", "document")
TURN, SAYS, END, NEXT_TEXT = "<|turn|>", "<|says|>", "<|end|>\n", "<|text|>"


def escaped(text: Column) -> Column:
    """``text`` in which no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: str | Column) -> Column:
    """A message of one text part, for conversations that hold text only."""
    value = F.col(text) if isinstance(text, str) else text
    nothing = {n: F.lit(None).cast(t) for n, t in (f.split(":") for f in PART[7:-1].split(","))}
    return F.array(F.struct(*[v.alias(n) for n, v in (nothing | {"kind": F.lit("text"), "text": value}).items()]))


def _written(part: Column) -> Column:
    """What a part adds to the text. A part of an unknown kind is taken for a document."""
    text = escaped(F.coalesce(part["text"], F.lit("")))
    placeholder = F.when(part["kind"].isin(*ATTACHMENTS), part["kind"]).otherwise("document")
    return F.when(part["kind"] == "text", text).otherwise(F.concat(F.lit("<|"), placeholder, F.lit("|>")))


def _content(parts: Column) -> Column:
    """All parts of a message as text."""
    def written(part: Column, number: Column) -> Column:
        follows = (number > 0) & (part["kind"] == "text") & (F.get(parts, number - 1)["kind"] == "text")
        return F.concat(F.when(follows, NEXT_TEXT).otherwise(""), _written(part))

    return F.array_join(F.transform(parts, written), "")


def parts_of(content: Column) -> Column:
    """The parts that a message's text was made of, as structs ``kind`` and ``text``; attachments have no text."""
    marks = "|".join(["text", *ATTACHMENTS])
    pieces = F.split(content, rf"(?=<\|)|(?<=<\|(?:{marks})\|>)")

    def read(piece: Column) -> Column:
        kind = F.when(piece.startswith("<|"), F.regexp_extract(piece, r"(\w+)", 1)).otherwise("text")
        return F.struct(kind.alias("kind"), F.when(kind == "text", unescaped(piece)).alias("text"))

    return F.transform(F.filter(pieces, lambda piece: ~piece.isin("", NEXT_TEXT)), read)


def shown(parts: Column) -> Column:
    """The text of all parts, with attachments as their placeholders."""
    return F.array_join(F.transform(parts, lambda p: F.coalesce(p["text"], F.concat(F.lit("<|"), p["kind"], F.lit("|>")))), "")


def _expanded(part: Column) -> Column:
    """How many tokens an attachment becomes; one of unknown size counts as one."""
    size = (
        F.when(part["kind"] == "image", F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH))
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
        .otherwise(part["pages"].cast("bigint") * TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1))


def format_turns(messages: DataFrame) -> DataFrame:
    """Each row of ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``) as a piece of training text.

    Returns ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and
    ``loss_end`` (the code points of ``formatted`` that are learnt: the
    content of assistant turns, else an empty range) and ``attachments``
    (``kind``, ``uri`` and ``tokens`` in the order of their placeholders). NULL
    roles, texts and part lists count as empty. Text parts without text are left
    out. Repeated rows are repeated turns.
    """
    parts = F.filter(
        F.coalesce("parts", F.array().cast(f"array<{PART}>")),
        lambda p: ~p["kind"].eqNullSafe(F.lit("text")) | (F.coalesce(p["text"], F.lit("")) != ""),
    )
    head = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    content = _content(parts)
    attached = F.transform(
        F.filter(parts, lambda p: ~p["kind"].eqNullSafe(F.lit("text"))),
        lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _expanded(p).alias("tokens")),
    )
    learnt = F.when(F.col("role") == "assistant", F.length("content")).otherwise(0)
    return (
        messages.select("conv_id", "turn", "role", head.alias("head"), content.alias("content"), attached.alias("attachments"))
        .select(
            "conv_id",
            "turn",
            F.concat("head", "content", F.lit(END)).alias("formatted"),
            F.length("head").alias("loss_start"),
            (F.length("head") + learnt).alias("loss_end"),
            "attachments",
        )
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, ``learnt`` and ``parts``, restored from the output of :func:`format_turns`.

    ``text`` shows attachments as their placeholders; ``learnt`` is the text
    under the loss mask. ``parts`` tells attachments from texts that quote a
    placeholder.
    """
    whole = F.col("formatted")
    pattern = r"(?s)^<\|turn\|>(.*?)<\|says\|>(.*)<\|end\|>\n$"
    masked = F.substring(whole, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    parts = parts_of(F.regexp_extract(whole, pattern, 2))
    return formatted.select(
        "conv_id",
        "turn",
        unescaped(F.regexp_extract(whole, pattern, 1)).alias("role"),
        shown(parts).alias("text"),
        shown(parts_of(masked)).alias("learnt"),
        parts.alias("parts"),
        F.length(whole).alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of the output of :func:`read_turns`.

    Gives the number of turns, a digest of all roles and texts in order, length
    and digest of the learnt text, and the formatted length. Turns with
    equal numbers are taken in the order of role and text, those without a number
    first. A conversation's
    turns stream through one task, which keeps only running digests.
    """
    columns = ["conv_id", "turn", "role", "text", "learnt", "formatted_chars"]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            finished = []
            for conv, _, role, text, learnt, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state:
                        finished.append((current, *state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += chars
            yield _digested(finished, batch.schema.field(0).type)
        if state:
            yield _digested([(current, *state)], batch.schema.field(0).type)

    def _digested(rows: list[tuple], id_kind: pa.DataType) -> pa.RecordBatch:
        ids, *rest = [list(c) for c in zip(*rows, strict=True)] or [[]] * 6
        n_turns, turns_hash, loss_chars, loss_hash, chars = rest
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, id_kind),
                pa.array(n_turns, pa.int64()),
                pa.array([h.hexdigest() for h in turns_hash], pa.string()),
                pa.array(loss_chars, pa.int64()),
                pa.array([h.hexdigest() for h in loss_hash], pa.string()),
                pa.array(chars, pa.int64()),
            ],
            names=names,
        )

    schema = f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.mapInArrow(run, schema)
