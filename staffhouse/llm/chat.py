r"""Format conversations for fine-tuning and parse them back, using only native Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[SEP]Anyone there?[/INST][ANS]Yes.</s>[ROLE]tool[SEP]42[/ROLE]

Consecutive turns with the same role are merged into one message, separated by `[SEP]`. A control token inside a text is
escaped with a backslash after its first character (`<\/s>`), even if it already has backslashes there. This prevents
control token injection, leaves all other text unchanged, and is reversed by removing one backslash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.lookup import HotKeys, skew_join, split_by_group_size
from staffhouse.operators.ordering import add_row_numbers

START, SEPARATOR = "<s>", "[SEP]"
# Opening and closing markers per role. Other roles use the fallback markers, with the role name as the first part.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
TRAINED_ROLE = "assistant"
TURNS_PER_SEGMENT = 256

_ALL_MARKERS = [*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS]
_CONTROL_TOKENS = [
    START,
    SEPARATOR,
    *(marker for pair in _ALL_MARKERS for marker in pair),
]
_CONTROL_TOKEN_START_PATTERN = "|".join(
    rf"\{token[0]}(?=\\*\Q{token[1:]}\E)" for token in _CONTROL_TOKENS
)


def escape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"(?=[<\[])(?:{_CONTROL_TOKEN_START_PATTERN})", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_TOKEN_START_PATTERN})\\", "$1")


def format_conversations(
    turns: DataFrame, segment_turns: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as (`conv_id`, `segment`, `is_whole`, `text`, `loss_spans`).

    `loss_spans` holds the 0-based `start` and the `length`, in code points, of each assistant turn in the output text.
    A conversation with at most `segment_turns` turns is emitted whole as segment 0. Longer ones are split into
    separate training examples, so that an arbitrarily long conversation never has to fit in one row or task.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Null ids form a single conversation. Texts are never truncated, extra columns are ignored,
    and empty input produces empty output.
    """
    cleaned = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    keys = ["conv_id", "segment", "is_whole"]
    segments = (
        _with_segment(cleaned, segment_turns)
        .groupBy(keys)
        .agg(sorted_turns.alias("turns"))
    )
    messages = segments.select(
        *keys, _merge_consecutive_turns(F.col("turns")).alias("messages")
    )
    fragments = F.concat(
        F.array(_make_fragment(F.lit(START))),
        F.flatten(F.transform("messages", _build_message_fragments)),
    )
    return messages.select(*keys, fragments.alias("pieces")).select(
        *keys,
        F.array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text back into its original turns, as an array of (`role`, `text`) structs."""
    closing_pattern = "|".join(
        rf"\Q{closing_marker}\E" for _, closing_marker in _ALL_MARKERS
    )
    messages = F.filter(
        F.split(F.substr(formatted_text, F.lit(len(START) + 1)), closing_pattern),
        lambda message: message != "",
    )

    def split_message(message: Column) -> Column:
        """Split a message into an array of its role followed by its unescaped texts."""
        role_prefixes = {
            opening_marker: role + SEPARATOR
            for role, (opening_marker, _) in ROLE_MARKERS.items()
        } | {FALLBACK_ROLE_MARKERS[0]: ""}
        for opening_marker, prefix in role_prefixes.items():
            message = F.replace(message, F.lit(opening_marker), F.lit(prefix))
        return F.transform(F.split(message, rf"\Q{SEPARATOR}\E"), unescape)

    def build_turns(parts: Column) -> Column:
        texts = F.slice(parts, 2, F.array_size(parts))
        return F.transform(
            texts, lambda text: F.struct(parts[0].alias("role"), text.alias("text"))
        )

    return F.flatten(F.transform(F.transform(messages, split_message), build_turns))


def extract_loss_texts(formatted_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted_text, span["start"] + 1, span["length"])
        ),
    )


def _with_segment(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment` and `is_whole`. Only long conversations need row numbers, which are computed across many tasks."""
    short_convs, long_convs = split_by_group_size(
        turns.withColumn("key", F.xxhash64("conv_id")), "key", segment_turns
    )
    numbered = add_row_numbers(long_convs, turns.columns, "number")
    conv_stats = numbered.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.count("*").alias("count")
    )
    with_stats = skew_join(
        numbered,
        conv_stats,
        ["conv_id"],
        hot=HotKeys.from_counts(conv_stats, ["conv_id"]),
    )
    segmented = with_stats.selectExpr(
        *turns.columns,
        f"(number - first) div {segment_turns} AS segment",
        "false AS is_whole",
    )
    return short_convs.selectExpr(
        *turns.columns, "0L AS segment", "true AS is_whole"
    ).union(segmented)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (`role`, `texts`) messages. The turns must be sorted."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message["role"].eqNullSafe(turn["role"])
        texts = F.when(
            is_same_role, F.array_append(last_message["texts"], turn["text"])
        ).otherwise(F.array(turn["text"]))
        previous_messages = F.slice(
            messages, 1, F.array_size(messages) - is_same_role.cast("int")
        )
        return F.array_append(
            previous_messages,
            F.struct(turn["role"].alias("role"), texts.alias("texts")),
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _make_fragment(text: Column, include_in_loss: Column | None = None) -> Column:
    return F.struct(
        text.alias("text"),
        (F.lit(False) if include_in_loss is None else include_in_loss).alias("trained"),
    )


def _build_message_fragments(message: Column) -> Column:
    """Return a message's markers and escaped texts as an array of fragments in output order."""
    role = message["role"]

    def get_role_marker(marker_index: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(role == role_name, markers[marker_index])
                for role_name, markers in ROLE_MARKERS.items()
            ),
            default,
        )

    opening_marker = get_role_marker(
        0,
        F.concat(
            F.lit(FALLBACK_ROLE_MARKERS[0]),
            escape_control_tokens(role),
            F.lit(SEPARATOR),
        ),
    )

    def build_turn_fragments(text: Column, index: Column) -> Column:
        prefix = F.when(index == 0, opening_marker).otherwise(SEPARATOR)
        return F.array(
            _make_fragment(prefix),
            _make_fragment(escape_control_tokens(text), role == TRAINED_ROLE),
        )

    return F.array_append(
        F.flatten(F.transform(message["texts"], build_turn_fragments)),
        _make_fragment(get_role_marker(1, F.lit(FALLBACK_ROLE_MARKERS[1]))),
    )


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc["end"]
        length = F.length(fragment["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(fragment["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((start + length).alias("end"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(fragments, initial_value, accumulate_spans)["spans"]
