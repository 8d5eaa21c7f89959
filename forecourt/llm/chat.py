r"""Format conversations with typed content parts for training, using only built-in column functions.

A turn is rendered as ``<|im_start|>role\ncontent<|im_end|>\n``. The content concatenates its parts in order: text is
inlined, and each image, audio clip or document becomes a placeholder such as ``<|image|>``, which the trainer expands
to the attachment's token count.

Every special token begins with ``<|``. In roles and text, a backslash is inserted after any ``<`` that precedes ``|``,
a backslash or the end of the string. This prevents special token injection, even across adjacent parts, and
:func:`unescape` restores the original text exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    expr,
    floor,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_multiply,
    try_sum,
    when,
)

from forecourt.functions.expressions import ColumnOrName, let
from forecourt.llm.documents import or_empty
from forecourt.llm.numbering import with_row_numbers
from forecourt.llm.workspace import store
from forecourt.operators.joins import lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_ROLE_NEWLINE_TOKEN = "<|newline|>"
_CHUNK_KEY = ["conv_id", "chunk", "n_chunks"]

# Schema of a content part. All fields are optional, and the part's type determines which ones are used.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "bigint",
    "height": "bigint",
    "seconds": "double",
    "pages": "bigint",
}
Part = dict[str, Column]


def escape(text: ColumnOrName) -> Column:
    """Escape anything that could start a special token. Null becomes an empty string."""
    return regexp_replace(or_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: ColumnOrName) -> Column:
    """Reverse :func:`escape`. Also works on a concatenation of escaped strings."""
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: ColumnOrName) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text").alias("type"), or_empty(text).alias("text")))


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. Override a ``visit_`` method to customize the output.

    An image uses one token per square patch of side ``patch_pixels``, audio uses ``tokens_per_second``, and a document
    uses ``tokens_per_page``. An attachment with a null or non-positive size falls back to ``unsized_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def visit(self, part: Part) -> Column:
        """Return a struct of the rendered ``text`` and the ``attachment``, if any. A null type defaults to text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Part) -> Column:
        """Render a text part with special tokens escaped."""
        return _render_text_part(escape(part["text"]))

    def visit_image(self, part: Part) -> Column:
        """Render an image placeholder with one token per patch."""
        patch_cols, patch_rows = (
            when(part[dim] > 0, ceil(part[dim] / self.patch_pixels))
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, try_multiply(patch_cols, patch_rows))

    def visit_audio(self, part: Part) -> Column:
        """Render an audio placeholder with a token count based on duration."""
        return self.placeholder(
            "audio", part, ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Part) -> Column:
        """Render a document placeholder with a token count based on the number of pages."""
        return self.placeholder(
            "document", part, try_multiply(part["pages"], lit(self.tokens_per_page))
        )

    def visit_unknown(self, part: Part) -> Column:
        """Render an unrecognized part as a generic attachment to preserve its URI."""
        return self.placeholder("attachment", part, lit(0))

    def placeholder(self, name: str, part: Part, tokens: Column) -> Column:
        """Build a ``<|name|>`` placeholder with the part's type, URI and token count as attachment metadata."""
        token_count = (
            when(tokens > 0, tokens).otherwise(self.unsized_tokens).cast("bigint")
        )
        attachment = struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            token_count.alias("tokens"),
        )
        return struct(lit(f"<|{name}|>").alias("text"), attachment.alias("attachment"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    chunk_turns: int = 4096,
) -> DataFrame:
    """Format turns with columns ``conv_id``, ``turn``, ``role`` and ``parts`` (array of :data:`PART_FIELDS` structs).

    Returns one row per ``conv_id`` and ``chunk``. A conversation of up to ``chunk_turns`` turns produces one row.
    Longer ones are split into ``n_chunks`` consecutive chunks of at most that many turns, numbered from 0. This
    distributes arbitrarily long conversations across tasks, regardless of their turn numbers. Each row contains:

    * ``n_turns`` and the formatted ``text``.
    * ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text part of ``loss_role``.
    * ``attachments``: the ``type``, ``uri``, ``tokens`` and ``start`` of each placeholder, in order.
    * ``attachment_tokens``: the number of tokens that the placeholders expand to.

    Turns are not deduplicated. Null turn numbers sort last, and ties are broken by role and content. A null role, text
    or parts array is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if chunk_turns < 1:
        raise ValueError(f"A chunk holds at least one turn, got {chunk_turns}")
    input_fields = turns.schema["parts"].dataType.elementType.fieldNames()

    def render_part(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else lit(None)
            for name in PART_FIELDS
        }
        return visitor.visit(
            {name: value.cast(PART_FIELDS[name]) for name, value in fields.items()}
        )

    header = concat(
        lit(TURN_START),
        replace(escape("role"), lit("\n"), lit(_ROLE_NEWLINE_TOKEN)),
        lit("\n"),
    )
    content = coalesce(transform("parts", render_part), array())
    rendered_turns = turns.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        or_empty("role").alias("role"),
        concat(
            array(_render_text_part(header)),
            content,
            array(_render_text_part(lit(TURN_END))),
        ).alias("segments"),
    )
    order_by = [col("turn").asc_nulls_last(), "role", "segments"]
    chunk_window = Window.partitionBy(*_CHUNK_KEY)
    index_cols = {
        "turn_no": row_number().over(chunk_window.orderBy(*order_by)),
        "last": size("segments") - 1,
    }
    numbered_turns = _assign_chunks(rendered_turns, order_by, chunk_turns).withColumns(
        index_cols
    )
    segments = numbered_turns.select(
        *_CHUNK_KEY,
        *index_cols,
        "role",
        posexplode("segments").alias("place", "segment"),
    )
    length = F.length("segment.text")
    with_offsets = segments.withColumn(
        "end", F.sum(length).over(chunk_window.orderBy("turn_no", "place"))
    )
    with_offsets = with_offsets.withColumn("start", col("end") - length)

    def collect_ordered(value: Column, condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("start", value.alias("value"))))
        )["value"]

    attachment = col("segment.attachment")
    is_loss_segment = (
        (col("role") == loss_role)
        & expr("place > 0 AND place < last")
        & attachment.isNull()
    )
    return with_offsets.groupBy(*_CHUNK_KEY).agg(
        F.max("turn_no").cast("bigint").alias("n_turns"),
        array_join(collect_ordered(col("segment.text"), length > 0), "").alias("text"),
        collect_ordered(struct("start", "end"), is_loss_segment & (length > 0)).alias(
            "loss_spans"
        ),
        collect_ordered(
            attachment.withField("start", col("start")), attachment.isNotNull()
        ).alias("attachments"),
        try_sum(coalesce(attachment["tokens"], lit(0))).alias("attachment_tokens"),
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        role_and_content = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = replace(role_and_content[0], lit(_ROLE_NEWLINE_TOKEN), lit("\n"))
        return struct(
            unescape(role).alias("role"), unescape(role_and_content[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_span_text(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the spans from formatted text, concatenate them without a separator and unescape the result."""

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text. Prepend a
    # byte order mark (BOM) so the decoder does not mistake the span's first character for one.
    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = substring(
                encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return decode(
                concat(lit("\ufeff".encode("utf-32-be")), span_bytes), "UTF-32"
            )

        return array_join(transform(spans, decode_span), "")

    return unescape(let(encode(text, "UTF-32"), extract_spans))


def _assign_chunks(
    turns: DataFrame, order_by: list[ColumnOrName], chunk_turns: int
) -> DataFrame:
    """Add ``chunk`` and ``n_chunks`` to each turn. Only multi-chunk conversations need sorting and row numbering."""
    chunk_counts = turns.groupBy("conv_id").agg(
        ceil(count("*") / chunk_turns).alias("n_chunks")
    )
    long_convs = store(chunk_counts.where("n_chunks > 1"))
    single_chunk_turns = lookup(
        turns, long_convs, ["conv_id"], "left_anti"
    ).withColumns({"chunk": lit(0), "n_chunks": lit(1)})
    numbered_turns = with_row_numbers(
        lookup(turns, long_convs, ["conv_id"], "inner"), ["conv_id"], order_by, "place"
    )
    return single_chunk_turns.unionByName(
        numbered_turns.withColumn("chunk", floor(col("place") / chunk_turns)).drop(
            "place"
        )
    )


def _render_text_part(text: Column) -> Column:
    null_attachment = lit(None).cast(
        "struct<type: string, uri: string, tokens: bigint>"
    )
    return struct(text.alias("text"), null_attachment.alias("attachment"))
