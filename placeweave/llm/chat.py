"""Formatting conversations for training, with a mask of what to learn.

Texts may hold strings that a template uses to mark turns. They are escaped,
so a text can never end its own turn or open another, and the escape can be
undone: a formatted conversation reads back to exactly its turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.chat_template import compile_template

# Strings with a meaning in this template or in other common chat formats.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
NEEDS_ESCAPE = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))

TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}'
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str | None) -> str:
    """``text`` with backslashes doubled and control strings broken by one."""
    return NEEDS_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text or "")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation formatted with ``TEMPLATE``."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", SPANS)])


def _format(template: str, batch_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "trim": lambda x: (x or "").strip()})
        done: list[tuple] = []
        turns: list[dict] = []
        current = size = 0

        def close() -> None:
            text, spans = render({"turns": turns})
            done.append((current, text, [{"begin": b, "end": e} for b, e in spans]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, FORMATTED.types)], schema=FORMATTED)

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if turns and conv_id != current:
                    close()
                    size += len(done[-1][1])
                    turns = []
                    if size > batch_chars:
                        yield batch_of(done)
                        done, size = [], 0
                current = conv_id
                turns.append({"role": role, "text": text})
        if turns:
            close()
        yield batch_of(done)

    return run


def format_conversations(turns: DataFrame, template: str = TEMPLATE, batch_chars: int = 4_000_000) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as one text per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the begin and end
    (in code points) of what the template marks as generated. Turns come in
    order of ``turn``, nulls first; rows that share a number are ordered by
    role and text, and repeated rows stay repeated. A null role or text is
    written as an empty one. Rows without a conv_id form one conversation,
    whose conv_id is null. Other columns are ignored. Conversations are
    sorted, not grouped, so a task holds one conversation at a time."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _format(template, batch_chars), "conv_id long, formatted string, loss_spans array<struct<begin: long, end: long>>"
    )


def _digest(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, marked in zip(formatted.to_pylist(), spans.to_pylist()):
        turns = read_turns(text)
        rows.append({
            "n_turns": len(turns), "transcript": "".join(f"{role}\n{said}\n" for role, said in turns),
            "learned": "".join(unescape(text[s["begin"] : s["end"]]) for s in marked),
        })
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("transcript", pa.string()), ("learned", pa.string())]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, transcript digest, and the
    length and digest of the text under the loss mask."""
    read = F.arrow_udf(_digest, "n_turns long, transcript string, learned string")
    return formatted.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), read("formatted", "loss_spans").alias("read")).select(
        "conv_id", "read.n_turns", F.sha2("read.transcript", 256).alias("turns_sha256"),
        F.char_length("read.learned").cast("long").alias("loss_chars"), F.sha2("read.learned", 256).alias("loss_sha256"), "formatted_chars",
    )
