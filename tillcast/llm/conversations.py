"""Detect faults in conversations and repair their role order with minimum-cost edits.

Messages are processed in *segments* of bounded length. Nearly every conversation fits in one segment and needs a single
shuffle. Longer conversations are sorted across tasks and split into segments. A backward and a forward pass over the
segments' cost matrices give each segment its cost-to-go and start state, after which segments are repaired
independently. The edits never depend on the segment boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    regexp_count,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    try_subtract,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillcast.llm.documents import text_or_empty
from tillcast.llm.joins import GroupTable
from tillcast.llm.role_edits import (
    MUST_GO,
    OTHER_ROLE,
    START,
    EditCosts,
    RoleEditor,
    terminal_cost_to_go,
    propagate_cost_to_go,
)
from tillcast.operators.ordering import add_row_number
from tillcast.session import ship_with_tasks, get_shuffle_partitions
from tillcast.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
MESSAGE_SORT_COLUMNS = ("turn", "role", "text")

# The conversation id wrapped in a struct, which makes the join key null-safe.
CONVERSATION_KEY = "key"


@dataclass(frozen=True)
class RepairedSegments:
    """Repaired segments: ``whole`` holds single-segment conversations, and ``long`` the segments of any longer ones."""

    whole: DataFrame
    long: DataFrame | None

    def messages(self) -> DataFrame:
        """Return the repaired messages: ``conv_id``, ``turn``, ``role`` and ``text``, with sort key ``segment, place``.

        ``turn`` is the original turn number, or null for an inserted message.
        """
        segments = (
            self.whole if self.long is None else self.whole.unionByName(self.long)
        )
        exploded = segments.select(
            f"{CONVERSATION_KEY}.conv_id",
            "segment",
            posexplode("repaired").alias("place", "message"),
        )
        return exploded.select("conv_id", "segment", "place", "message.*")

    def report(self) -> DataFrame:
        """Return one row per conversation summarizing the faults found and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn, each ``FAULTS`` column counts messages
        with that fault, and ``illegal`` counts invalid role transitions between adjacent messages. ``cost`` and
        ``audit`` describe the edits, and ``repaired_sha256`` is the checksum of the repaired ``role:text`` lines. The
        checksum must be computed sequentially, so for that step only a long conversation streams through one task.
        """
        stat_cols = [
            CONVERSATION_KEY,
            "first_turn",
            "last_turn",
            "n_turns",
            *FAULTS,
            "illegal",
            "cost",
            "audit",
        ]
        report = self.whole.select(
            *stat_cols, sha2(_format_transcript(), 256).alias("repaired_sha256")
        )
        if self.long is not None:
            segment_stats = self.long.select(
                *stat_cols,
                "segment",
                "initials",
                _format_transcript().cast("binary").alias("transcript"),
            )
            report = report.unionByName(_aggregate_segment_stats(segment_stats))
        turn_span = try_subtract("last_turn", "first_turn")
        gaps = (
            when(col("n_turns") > 0, turn_span - (col("n_turns") - 1))
            .otherwise(0)
            .alias("gaps")
        )
        return report.select(
            f"{CONVERSATION_KEY}.conv_id",
            gaps,
            *FAULTS,
            "illegal",
            "cost",
            "audit",
            "repaired_sha256",
        )


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), segment_size: int = 1_024
) -> RepairedSegments:
    """Edit each conversation into an optional system message followed by user/assistant pairs, or into an empty one.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, whatever their names.
    Roles are matched on their first letter. Each message is assigned the first fault that applies: *blank*,
    *duplicate* (same role and text as an earlier message), or *truncated* (does not end with ``.``, ``!`` or ``?``).
    Blank and duplicate messages are always deleted. Others may be deleted, kept or relabeled with the expected role,
    and empty messages may be inserted. Ties between minimum-cost edits go to the audit string that sorts first.

    A null role or text is treated as empty, null turns sort first, and all rows with a null id form one conversation.
    Messages with the same turn are ordered by role and then text, and a repeated row is a duplicate. Empty input yields
    empty results. Texts may be of any length; a task holds ``segment_size`` of them at a time and sends none to Python.
    """
    role = coalesce("role", lit("")).alias("role")
    keyed = messages.select(
        struct("conv_id").alias(CONVERSATION_KEY),
        col("turn").cast("long"),
        role,
        text_or_empty(),
    )
    long_conversations = GroupTable.of(
        keyed, CONVERSATION_KEY, having=f"group_size > {segment_size:d}"
    )
    if not long_conversations.count:
        return RepairedSegments(
            _repair_segments(_segment_short_conversations(keyed), costs), None
        )
    with_size = long_conversations.join(keyed, "left")
    is_short = isnull("group_size")
    short_df, long_df = (
        with_size.where(condition).drop("group_size")
        for condition in (is_short, ~is_short)
    )
    return RepairedSegments(
        _repair_segments(_segment_short_conversations(short_df), costs),
        _repair_segments(
            _add_boundary_states(
                _segment_long_conversations(long_df, segment_size), costs
            ),
            costs,
        ),
    )


def _segment_short_conversations(messages: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(
            Window.partitionBy(CONVERSATION_KEY, "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged = messages.repartition(CONVERSATION_KEY).withColumns(
        {"is_repeat": is_duplicate, "segment": lit(0).cast("long")}
    )
    return _aggregate_segments(flagged).withColumns(
        {"state": lit(START), "outlook": lit(None).cast("array<double>")}
    )


def _segment_long_conversations(messages: DataFrame, segment_size: int) -> DataFrame:
    """Split long conversations into segments. The partition id breaks ties between identical rows to avoid skew."""
    content_hash = sha2(to_json(struct(CONVERSATION_KEY, "role", "text")), 256)
    hashed = messages.withColumns(
        {"content": content_hash, "origin": spark_partition_id()}
    )
    numbered = add_row_number(
        hashed, [*MESSAGE_SORT_COLUMNS, "origin"], by=[CONVERSATION_KEY]
    )
    with_first_position = GroupTable.repeated(
        numbered, "content", F.min("position").alias("first")
    ).join(numbered, "left")
    is_duplicate = col("position") > coalesce("first", "position")
    segmented = with_first_position.withColumns(
        {
            "is_repeat": is_duplicate,
            "segment": floor((col("position") - 1) / segment_size),
        }
    )
    return materialize(_aggregate_segments(segmented))


def _aggregate_segments(messages: DataFrame) -> DataFrame:
    """Return one row per segment with its sorted ``messages``, their ``symbols`` and ``initials``, and its counts."""
    trimmed = col("trimmed")
    initial = col("initial")
    has_end_punctuation = greatest(*(trimmed.endswith(char) for char in SENTENCE_ENDS))
    fault = (
        when(trimmed == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~has_end_punctuation, "truncated")
    )
    symbol = (
        when(isnull("fault"), initial)
        .when(col("fault") == "truncated", upper(initial))
        .otherwise(MUST_GO)
    )
    first_letter = substring("role", 1, 1)
    message = struct(
        *MESSAGE_SORT_COLUMNS, "is_repeat", "initial", symbol.alias("symbol")
    )
    num_valid_transitions = regexp_count(
        "initials", lit(f"(?={'|'.join(VALID_ROLE_TRANSITIONS)}).")
    )
    return (
        messages.withColumn("trimmed", rtrim("text", lit(WHITE_SPACE)))
        .withColumns(
            {
                "fault": fault,
                "initial": when(first_letter.isin(*"sua"), first_letter).otherwise(
                    OTHER_ROLE
                ),
            }
        )
        .groupBy(CONVERSATION_KEY, "segment")
        .agg(
            sort_array(collect_list(message)).alias("messages"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
        )
        .withColumns(
            {
                f"{name}s": array_join(f"messages.{name}", "")
                for name in ("symbol", "initial")
            }
        )
        .withColumn(
            "n_turns", size(array_distinct(array_compact("messages.turn"))).cast("long")
        )
        .withColumn(
            "illegal", (size("messages") - 1 - num_valid_transitions).cast("long")
        )
    )


def _add_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's start ``state`` and the cost-to-go after it (``outlook``, null for the last segment)."""

    def backward_step(
        cost_to_go: list[float] | None, transition: list[list[float]]
    ) -> tuple:
        return (
            propagate_cost_to_go(transition, cost_to_go or terminal_cost_to_go(costs)),
            cost_to_go,
        )

    def forward_step(state: int | None, exit_states: list[int]) -> tuple[int, int]:
        state = START if state is None else state
        return exit_states[state], state

    transition = _apply_editor_method(
        costs, RoleEditor.transition, "array<array<double>>", "symbols"
    )
    transitions = segments.select(
        CONVERSATION_KEY, "segment", "symbols", transition.alias("transition")
    )
    with_cost_to_go = _scan_segments(
        transitions,
        desc("segment"),
        "transition",
        backward_step,
        "outlook array<double>",
    )
    repartitioned = with_cost_to_go.repartition(
        get_shuffle_partitions(segments.sparkSession), CONVERSATION_KEY, "segment"
    )
    with_exits = repartitioned.withColumn(
        "exits",
        _apply_editor_method(
            costs, RoleEditor.exits, "array<int>", "symbols", "outlook"
        ),
    )
    boundary_states = _scan_segments(
        with_exits.drop("symbols"), asc("segment"), "exits", forward_step, "state int"
    )
    return segments.join(boundary_states, [CONVERSATION_KEY, "segment"])


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Replace ``messages`` with the ``repaired`` messages, and add the ``cost`` and ``audit`` of the edits."""

    def build_message(source_index: Column, new_role: Column) -> Column:
        original = get("messages", source_index)
        role = coalesce(new_role, original["role"])
        text = coalesce(original["text"], lit(""))
        return struct(
            original["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    repair_schema = (
        "struct<cost: long, audit: string, sources: array<int>, roles: array<string>>"
    )
    with_repair = segments.withColumn(
        "repair",
        _apply_editor_method(
            costs, RoleEditor.repair, repair_schema, "symbols", "state", "outlook"
        ),
    )
    passthrough_cols = segments.drop("messages", "symbols", "state", "outlook").columns
    messages = zip_with("repair.sources", "repair.roles", build_message).alias(
        "repaired"
    )
    return with_repair.select(
        *passthrough_cols, "repair.cost", "repair.audit", messages
    )


def _apply_editor_method(
    costs: EditCosts, method: Callable, return_type: str, *columns: str
) -> Column:
    """Apply a :class:`RoleEditor` method to each row as an Arrow UDF. Rows in a batch share one editor's caches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        editor = RoleEditor(costs)
        return pa.array(
            [
                method(editor, *row)
                for row in zip(*(array.to_pylist() for array in arrays))
            ],
            arrow_type,
        )

    return arrow_udf(ship_with_tasks(apply_to_batch), return_type).asNondeterministic()(
        *columns
    )


def _scan_segments(
    segments: DataFrame,
    order: Column,
    input_col: str,
    step: Callable[[Any, Any], tuple],
    output_ddl: str,
) -> DataFrame:
    """Scan each conversation's segments in constant memory, replacing ``input_col`` with the ``output_ddl`` column.

    ``step`` takes the accumulator (initially ``None``) and a segment's value, and returns ``(accumulator, output)``.
    """
    (field,) = StructType.fromDDL(output_ddl)
    output_col = field.name
    arrow_type = to_arrow_type(field.dataType)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key = acc = None
        for batch in batches:
            results = []
            for key, value in zip(
                batch[CONVERSATION_KEY].to_pylist(), batch[input_col].to_pylist()
            ):
                acc, result = step(acc if key == previous_key else None, value)
                results.append(result)
                previous_key = key
            yield batch.drop_columns(input_col).append_column(
                output_col, pa.array(results, arrow_type)
            )

    sorted_segments = segments.repartition(CONVERSATION_KEY).sortWithinPartitions(
        CONVERSATION_KEY, order
    )
    return sorted_segments.mapInArrow(
        ship_with_tasks(scan_partition),
        StructType([*segments.drop(input_col).schema, field]),
    )


def _format_transcript() -> Column:
    return array_join(
        transform(
            "repaired", lambda message: concat_ws(":", message["role"], message["text"])
        ),
        "\n",
    )


def _aggregate_segment_stats(segments: DataFrame) -> DataFrame:
    """Aggregate segment statistics per long conversation, accounting for the boundaries between segments."""

    def update_checksum(hasher: Any, transcript: bytes) -> tuple[Any, str]:
        if transcript and hasher:
            hasher.update(b"\n" + transcript)
        elif transcript:
            hasher = hashlib.sha256(transcript)
        return hasher, (hasher or hashlib.sha256()).hexdigest()

    segment_window = Window.partitionBy(CONVERSATION_KEY).orderBy("segment")
    boundary_transition = concat(
        lag(substring("initials", -1, 1)).over(segment_window),
        substring("initials", 1, 1),
    )
    shares_turn = col("first_turn") == lag("last_turn").over(segment_window)
    return (
        _scan_segments(
            segments, asc("segment"), "transcript", update_checksum, "checksum string"
        )
        .withColumns({"seam": boundary_transition, "shares_turn": shares_turn})
        .groupBy(CONVERSATION_KEY)
        .agg(
            F.min("first_turn").alias("first_turn"),
            F.max("last_turn").alias("last_turn"),
            (F.sum("n_turns") - count_if("shares_turn")).alias("n_turns"),
            *(F.sum(name).alias(name) for name in (*FAULTS, "cost")),
            (
                F.sum("illegal") + count_if(~col("seam").isin(*VALID_ROLE_TRANSITIONS))
            ).alias("illegal"),
            array_join(
                sort_array(collect_list(struct("segment", "audit")))["audit"], ""
            ).alias("audit"),
            max_by("checksum", "segment").alias("repaired_sha256"),
        )
    )
