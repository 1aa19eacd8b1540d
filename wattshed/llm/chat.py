"""Convert multi-speaker conversations into one training example per participant.

Turns are grouped into bounded-size parts in a single shuffle. Turns in long conversations are first numbered with
a range shuffle to distribute the work across tasks. Rendering uses Spark's built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.columns import sanitize_text
from wattshed.llm.shuffles import broadcast_if_small, materialize
from wattshed.operators.ranking import number_rows

TURNS_PER_PART = 512
SYSTEM, UNKNOWN = "system", "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. A turn is rendered as ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape delimiters in speaker-supplied text by inserting a space, preventing turn injection."""
        for delimiter in (self.opening, self.closing):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[:1]} {delimiter[1:]}")
            )
        return text


def rotate_perspectives(
    conversations_df: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, ``speaker_column``, ``text``) once per participant.

    The participant is rendered as ``assistant`` and other speakers as ``user name=<speaker>``. The ``system``
    speaker keeps its role and is not a participant. Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``,
    ``text``, ``loss_spans`` and ``n_loss_chars``. Loss spans (zero-based code point offsets, end-exclusive) cover
    the participant's own messages and their closing delimiters; everything else is masked. Parts are numbered from
    0, contain up to ``turns_per_part`` turns, and form the full conversation when concatenated in order.

    Identical rows are deduplicated. Turns are ordered by turn number (nulls last), then speaker, then text. Null
    text is treated as empty, a null speaker becomes ``unknown``, and null is a valid ``conv_id``. Conversations
    with only system turns produce no rows. Other columns are ignored.
    """
    turns_df = conversations_df.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN)).alias(
            "speaker"
        ),
        sanitize_text("text").alias("text"),
    )
    turn_counts_df = turns_df.groupBy("conversation").count()
    speaker_label = template.defuse(F.regexp_replace("speaker", r"(?U)\s+", "_"))
    turn_struct = F.struct(
        F.isnull("turn"), "turn", "speaker", speaker_label.alias("label"), "text"
    )
    escaped_turns = F.transform(
        F.sort_array(F.collect_set(turn_struct)),
        lambda turn: turn.withField("text", template.defuse(turn.text)),
    )
    parts_df = (
        _with_parts(turns_df, turn_counts_df, turns_per_part)
        .groupBy("conversation", "part")
        .agg(escaped_turns.alias("turns"))
    )
    speakers_df = turns_df.filter(F.col("speaker") != SYSTEM).select(
        "conversation", F.col("speaker").alias("perspective")
    )
    part_numbers = F.sequence(F.lit(0), F.floor((F.col("count") - 1) / turns_per_part))
    participants_df = (
        speakers_df.distinct()
        .join(turn_counts_df, "conversation")
        .withColumn("part", F.explode(part_numbers))
    )
    perspectives_df = parts_df.join(participants_df, ["conversation", "part"])
    rendered_df = perspectives_df.select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        _render(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return rendered_df.withColumn("n_loss_chars", n_loss_chars)


def _with_parts(
    turns_df: DataFrame, turn_counts_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Assign each turn a ``part``. Row numbers are only needed for conversations that may span multiple parts."""
    join_key = F.xxhash64("conversation")
    long_keys_df = materialize(
        turn_counts_df.filter(F.col("count") > turns_per_part).select(
            join_key.alias("long_key")
        ),
        "long-conversations",
    )
    long_keys_df = broadcast_if_small(long_keys_df)
    is_long = join_key == F.col("long_key")
    order_by = [F.asc_nulls_last("turn"), "speaker", "text"]
    numbered_df = number_rows(
        turns_df.join(long_keys_df, is_long, "left_semi").distinct(),
        ["conversation"],
        order_by,
    )
    long_turns_df = numbered_df.select(
        *turns_df.columns,
        F.floor((F.col("position") - 1) / turns_per_part).alias("part"),
    )
    return long_turns_df.unionByName(
        turns_df.join(long_keys_df, is_long, "left_anti").withColumn("part", F.lit(0))
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    role = (
        F.when(turn.speaker == F.col("perspective"), "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), turn.label))
    )
    return F.concat(F.lit(template.opening), role, F.lit("\n"))


def _render(template: ChatTemplate) -> Column:
    suffix = F.lit(f"{template.closing}\n")
    return F.concat_ws(
        "",
        F.transform(
            "turns",
            lambda turn: F.concat(_render_header(turn, template), turn.text, suffix),
        ),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(state: Column, turn: Column) -> Column:
        start = state.reached + F.length(_render_header(turn, template))
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = F.array_append(
            state.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.speaker == F.col("perspective"), extended_spans).otherwise(
            state.spans
        )
        return F.struct((end + 1).alias("reached"), spans.alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<reached:bigint,spans:array<struct<start:bigint,end:bigint>>>"
    )
    return F.aggregate(
        "turns", initial_state, accumulate_spans, lambda state: state.spans
    )
