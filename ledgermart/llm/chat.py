"""Format multimodal conversations as training text, using only built-in Spark SQL functions.

Each turn has an array of content parts: text, images, audio and documents. Visitors define how each
type is handled. Text is escaped. Every other part is replaced with a placeholder and recorded as an
attachment, along with the number of tokens that the model's encoder will expand it to.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from ledgermart.llm.columns import let, coalesce_empty

PART_FIELDS = {
    "type": "STRING",
    "text": "STRING",
    "uri": "STRING",
    "width": "INT",
    "height": "INT",
    "seconds": "DOUBLE",
    "pages": "INT",
}
ESCAPE = "␛"


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of type ``part_type``. Omitted :data:`PART_FIELDS` are null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Builds a column expression for a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(part_type == "document", self.document(part))
            .otherwise(self.unknown(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...

    @abstractmethod
    def unknown(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class Template(PartVisitor):
    """Renders a turn as ``turn_start role body_start body turn_end``, with its parts joined by newlines.

    To prevent special-token injection, any marker, placeholder or ``reserved`` string in a role or
    text has :data:`ESCAPE` inserted after its first character. ``ESCAPE`` itself is doubled.
    """

    turn_start: str = "<|im_start|>"
    body_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(c) < 2
            or first_chars.intersection(c[1:])
            or {ESCAPE, "\n"}.intersection(c)
            for c in self.controls
        ):
            raise ValueError(
                "control strings need two characters, on one line, and must not be able to overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = map(
            self.placeholder.format, ("image", "audio", "document", "attachment")
        )
        return (
            self.turn_start,
            self.body_start,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(
            coalesce_empty(text), "|".join([ESCAPE, *patterns]), f"$0{ESCAPE}"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){ESCAPE}(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            fields = split(
                substring_index(turn, self.turn_start, -1), re.escape(self.body_start)
            )
            return let(
                fields,
                lambda x: struct(
                    self.unescape(x[0]).alias("role"), self.unescape(x[1]).alias("text")
                ),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def text(self, part: Column) -> Column:
        return self.escape(part["text"])

    def image(self, part: Column) -> Column:
        return lit(self.placeholder.format("image"))

    def audio(self, part: Column) -> Column:
        return lit(self.placeholder.format("audio"))

    def document(self, part: Column) -> Column:
        return lit(self.placeholder.format("document"))

    def unknown(self, part: Column) -> Column:
        return lit(self.placeholder.format("attachment"))


@dataclass(frozen=True)
class Expansion(PartVisitor):
    """Counts the tokens that a part's placeholder expands to (at least one). Null for text, which has no placeholder.

    A missing dimension, duration or page count falls back to ``default_pixels``, ``default_seconds`` or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30

    def text(self, part: Column) -> Column:
        return lit(None).cast("long")

    def image(self, part: Column) -> Column:
        width, height = (
            _measure_or_default(part[dim], self.default_pixels)
            for dim in ("width", "height")
        )
        return ceil(width / self.patch_pixels) * ceil(height / self.patch_pixels)

    def audio(self, part: Column) -> Column:
        return ceil(
            _measure_or_default(part["seconds"], self.default_seconds)
            * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return _measure_or_default(part["pages"], 1).cast("long") * self.tokens_per_page

    def unknown(self, part: Column) -> Column:
        return lit(1)


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    expansion: Expansion = Expansion(),
    target_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts``, with a single shuffle.

    Returns one row per ``conv_id`` and ``segment``. A segment covers ``segment_turns`` turn numbers,
    so that very long conversations are split across tasks to avoid skew; segment texts can simply be
    concatenated. In addition to ``text`` and ``n_turns``, the output contains:

    - ``loss_spans``: the body of each ``target_role`` turn, as ``start`` and ``length`` in code points
      and as ``byte_start`` and ``byte_length`` in UTF-8 bytes. Offsets are zero-based.
    - ``attachments``: the ``turn``, ``type``, ``uri`` and ``n_tokens`` of each placeholder, in order.
    - ``attachment_tokens``: the total token count of the attachments.

    A null role, text or parts array is treated as empty. Rows with a null ``turn`` come last, in a null
    segment. Rows with the same ``turn`` are all kept, ordered by role and content. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no rows.
    """

    def build_attachment(part: Column) -> Column:
        n_tokens = expansion.visit(part).alias("n_tokens")
        return struct(
            "turn", part["type"].alias("type"), part["uri"].alias("uri"), n_tokens
        )

    parts = coalesce("parts", array())
    rendered = turns.select(
        "conv_id",
        "turn",
        "role",
        expr(f"turn div {int(segment_turns)}").alias("segment"),
        concat(
            lit(template.turn_start),
            template.escape(col("role")),
            lit(template.body_start),
        ).alias("head"),
        array_join(transform(parts, template.visit), "\n").alias("body"),
        F.filter(
            transform(parts, build_attachment), lambda x: x["n_tokens"].isNotNull()
        ).alias("attachments"),
    ).withColumn("text", concat("head", "body", lit(template.turn_end)))

    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "body", "attachments"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)

    def span_cols(length_fn, prefix: str) -> list[Column]:
        start = zeroifnull(F.sum(length_fn("text")).over(preceding_window)) + length_fn(
            "head"
        )
        return [
            start.alias(f"{prefix}start"),
            length_fn("body").cast("long").alias(f"{prefix}length"),
        ]

    span = when(
        col("role") == target_role,
        struct(*span_cols(length, ""), *span_cols(octet_length, "byte_")),
    )
    numbered_turns = rendered.withColumns(
        {"place": row_number().over(turn_window), "span": span}
    )
    segments = numbered_turns.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(struct("place", "text", "span", "attachments"))).alias(
            "turns"
        )
    )
    attachments = flatten("turns.attachments")
    return segments.select(
        "conv_id",
        "segment",
        concat_ws("", "turns.text").alias("text"),
        size("turns").cast("long").alias("n_turns"),
        array_compact("turns.span").alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(
            attachments["n_tokens"], lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("attachment_tokens"),
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract the text covered by each of the ``loss_spans``, without unescaping it."""

    def slice_span(data: Column, span: Column) -> Column:
        return substring(
            data, span["byte_start"].cast("int") + 1, span["byte_length"].cast("int")
        ).cast("string")

    return let(
        formatted.cast("binary"),
        lambda data: transform(spans, lambda span: slice_span(data, span)),
    )


def _measure_or_default(value: Column, default: float) -> Column:
    """Return ``value``, or ``default`` if it is null, non-positive or too large for a real attachment."""
    return when((value > 0) & (value < 2**31), value).otherwise(default)
