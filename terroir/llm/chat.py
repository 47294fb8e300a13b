"""Format conversations with any chat template and locate each turn in the output.

The template is treated as a black box from turns to text. It renders the first turn, then the first two, and so on.
The text appended at each step is that turn's span. If an output does not start with the previous one, the template
rewrites history, for example by dropping earlier reasoning or moving an end marker.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terroir.llm import chat_template
from terroir.llm.chat_template import Turn
from terroir.llm.corpus import null_as_empty
from terroir.operators.ordering import Order, with_row_number_for_duplicates
from terroir.workspace import materialize, materialize_with_metrics

Template = Callable[[Sequence[Turn]], str]
Span = tuple[int, int]

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FORMATTED_SCHEMA = f"conv_id bigint, part bigint, text string, turns {_SPANS_TYPE}, loss_mask {_SPANS_TYPE}, rewrites_history boolean"
_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
# Context turns added to each part beyond the template's declared `look_back`, used to validate that declaration.
_EXTRA_CONTEXT_TURNS = 2
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class LocalTemplate:
    """A template declared to be append-only and to render each turn using at most `look_back` preceding turns."""

    render: Template
    look_back: int

    def __call__(self, turns: Sequence[Turn]) -> str:
        return self.render(turns)


DEFAULT_TEMPLATE = LocalTemplate(chat_template.render, look_back=0)


def format_conversations(
    turns: DataFrame,
    template: Template = DEFAULT_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Render the rows (`conv_id`, `turn`, `role`, `text`) of each conversation, ordered by `turn`.

    Returns `conv_id`, `part`, the formatted `text`, the spans of its `turns`, a `loss_mask` covering only the texts of
    `trained_roles`, `rewrites_history` and `is_split`. Spans are half-open code point ranges. If the template rewrites
    history, spans refer to its final output, and each turn's span covers only that turn's text.

    The text always equals the template's output for the full conversation. In general this takes one task per
    conversation and time quadratic in the number of turns. With a `LocalTemplate`, conversations longer than
    `turns_per_part` are marked `is_split` and rendered in parallel as parts, numbered from 0, that concatenate to the
    full text. The job fails if a part violates the template's declaration.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role, then by text
    prefix. Duplicate rows are all rendered, texts are never truncated, and rows with a null ID form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    string_cols = (null_as_empty(name).alias(name) for name in ("role", "text"))
    turns_df = turns.select(F.col("conv_id").cast("long"), "turn", *string_cols)

    def render_parts(parts: DataFrame, order: Order, is_split: bool) -> DataFrame:
        def format_group(key: tuple, rows: Iterable[dict]) -> tuple:
            return *key, *_format_part(list(rows), template, trained_roles, is_split)

        return _aggregate_groups(
            parts, ["conv_id", "part"], order, format_group, _FORMATTED_SCHEMA
        ).withColumn("is_split", F.lit(is_split))

    def render_unsplit(conversations: DataFrame) -> DataFrame:
        return render_parts(
            conversations.withColumns({"part": F.lit(0), "is_context": F.lit(False)}),
            _turn_order(),
            False,
        )

    if not isinstance(template, LocalTemplate):
        return render_unsplit(turns_df)
    if turns_per_part < 1 or template.look_back < 0:
        raise ValueError("a part has a turn or more, and a template cannot look ahead")
    turn_counts = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, metrics = materialize_with_metrics(
        turn_counts.where(F.col("count") > turns_per_part), count=F.count("*")
    )
    if not metrics["count"]:
        return render_unsplit(turns_df)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df, long_df = (
        turns_df.join(long_ids, is_long, how) for how in ("left_anti", "left_semi")
    )
    parts_df = _split_into_parts(
        materialize(long_df), turns_per_part, template.look_back + _EXTRA_CONTEXT_TURNS
    )
    return render_unsplit(short_df).union(
        render_parts(parts_df, ["number"], True).where(F.size("turns") > 0)
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse and hash conversations formatted with the default template, for round-trip validation.

    Returns `conv_id`, `n_turns`, `turns_sha256` over each newline-terminated role and text, `loss_chars` and
    `loss_sha256` of the unescaped text under the loss mask, and `formatted_chars`. Hashing is sequential, so the parts
    of a split conversation stream through one task. Unsplit conversations are not shuffled again.
    """
    split_digests = _aggregate_groups(
        formatted.where("is_split"),
        ["conv_id"],
        ["part"],
        _digest_conversation,
        _DIGESTS_SCHEMA,
    )
    return _aggregate_sorted_groups(
        formatted.where("NOT is_split"),
        ["conv_id"],
        _digest_conversation,
        _DIGESTS_SCHEMA,
    ).union(split_digests)


def render_with_spans(
    template: Template, turns: list[Turn], n_context: int = 0
) -> tuple[str, list[Span], list[Span], bool]:
    """Render the turns after the first `n_context` and return (text, turn spans, text spans, rewrites history)."""
    previous = template(turns[:n_context]) if n_context else ""
    offset = len(previous)
    turn_spans = []
    text_spans = []
    for turn_index in range(n_context, len(turns)):
        output = template(turns[: turn_index + 1])
        if not output.startswith(previous):
            output = template(turns)
            spans = [
                _find_text_span(template, turns, i, output)
                for i in range(n_context, len(turns))
            ]
            return output, spans, spans, True
        start, end = _find_text_span(
            template, turns[: turn_index + 1], turn_index, output
        )
        turn_spans.append((len(previous) - offset, len(output) - offset))
        text_spans.append((start - offset, end - offset))
        previous = output
    return previous[offset:], turn_spans, text_spans, False


def _find_text_span(
    template: Template, turns: list[Turn], turn_index: int, output: str
) -> Span:
    """Locate a turn's text by rendering two probe texts and excluding the outputs' common prefix and suffix."""
    role = turns[turn_index][0]
    output_a, output_b = (
        template([*turns[:turn_index], (role, probe), *turns[turn_index + 1 :]])
        for probe in "ab"
    )
    start = _common_prefix_length(output_a, output_b)
    return start, max(
        start,
        len(output)
        - _common_prefix_length(output_a[start:][::-1], output_b[start:][::-1]),
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _turn_order() -> Order:
    """Whole texts are not among the keys, because a sample of the keys is sent to every task."""
    return [
        F.isnull("turn"),
        "turn",
        "role",
        F.substring("text", 1, 100),
        F.xxhash64("text"),
    ]


def _split_into_parts(
    turns_df: DataFrame, turns_per_part: int, n_context: int
) -> DataFrame:
    """Assign each turn to a `part`, and copy the preceding `n_context` turns into each part as context."""
    numbered = with_row_number_for_duplicates(
        turns_df, ["conv_id"], _turn_order(), "number"
    )
    primary_part, last_part = (
        F.expr(f"(number - 1 + {offset}) DIV {turns_per_part}")
        for offset in (0, n_context)
    )
    exploded = numbered.withColumn(
        "part", F.explode(F.sequence(primary_part, last_part))
    )
    return exploded.withColumn("is_context", F.col("part") > primary_part)


def _format_part(
    rows: list[dict], template: Template, trained_roles: Collection[str], is_split: bool
) -> tuple:
    turns = [(row["role"], row["text"]) for row in rows]
    n_context = sum(row["is_context"] for row in rows)
    text, turn_spans, text_spans, rewrites_history = render_with_spans(
        template, turns, n_context
    )
    if is_split:
        n_extra = max(n_context - template.look_back, 0)
        declared_context = (
            template(turns[n_extra:n_context]) if n_extra < n_context else ""
        )
        if rewrites_history or (
            text and template(turns[n_extra:]) != declared_context + text
        ):
            raise ValueError(
                f"the template rewrites history or looks back more than {template.look_back} turns"
            )
    loss_mask = [
        span
        for (role, _), span in zip(turns[n_context:], text_spans)
        if role in trained_roles
    ]
    return text, turn_spans, loss_mask, rewrites_history


def _digest_conversation(key: tuple, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat_template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_mask"]:
            loss_text = chat_template.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        *key,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _aggregate_groups(
    df: DataFrame, keys: list[str], order: Order, agg_func: Callable, schema: str
) -> DataFrame:
    return _aggregate_sorted_groups(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        keys,
        agg_func,
        schema,
    )


def _aggregate_sorted_groups(
    df: DataFrame, keys: list[str], agg_func: Callable, schema: str
) -> DataFrame:
    """Aggregate each run of equal keys to one row. Unlike a grouped map, this streams rows and batches small groups."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (record for chunk in slices for record in chunk.to_pylist())
        results = (
            agg_func(*group)
            for group in groupby(
                records, lambda record: tuple(record[key] for key in keys)
            )
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(aggregate_batches, schema)
