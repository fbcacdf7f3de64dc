"""Apply upserts and deletes to a corpus without changing positions, which key stored vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.text import build_model_input
from embedmill.operators.chunks import DEFAULT_CHUNK_SIZE, chunk_start
from embedmill.operators.joins import lookup_join
from embedmill.operators.ordering import get_latest_per_key, add_row_numbers
from embedmill.scratch import materialize
from embedmill.sources.tables import CORPUS_FIELDS

EDIT_ORDER = ("edited_at", "edit_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each entity's latest edit, regardless of delivery order or duplicates."""
    return get_latest_per_key(edits, ["_id"], EDIT_ORDER)


def next_position(corpus: DataFrame) -> int:
    """Return the maximum position plus one, or 0 for an empty corpus."""
    return corpus.selectExpr("coalesce(max(pos) + 1, 0)").first()[0]


def merge_edits(
    corpus: DataFrame, edits: DataFrame, next_pos: int | None = None
) -> DataFrame:
    """Return the edited corpus with a `change` column: "kept", "updated" or "inserted".

    Deleted rows leave their positions unused. New entities get consecutive positions in edit id
    order, starting at `next_pos`, which defaults to the position after the last row.
    """
    if next_pos is None:
        next_pos = next_position(corpus)
    active_rows = apply_edits_with_flags(corpus, edits, next_pos).filter("NOT deleted")
    return active_rows.select("pos", *CORPUS_FIELDS, "change")


def find_stale_chunks(
    edited: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """List chunks with an insert, delete or changed input in `apply_edits_with_flags` output."""
    start_col = chunk_start(chunk_size).alias("chunk_start")
    return edited.filter("deleted OR changed").select(start_col).distinct()


def apply_edits_with_flags(
    corpus: DataFrame, edits: DataFrame, next_pos: int | None
) -> DataFrame:
    """Return all rows with their current values, their `change` and three flags.

    The flags mark whether the row is `deleted`, any field `differs`, and its model input has
    `changed`. New entities get positions starting at `next_pos`, or are ignored if it is None.
    """
    latest_edits = materialize(get_latest_edits(edits))
    existing = _apply_edits_to_existing_rows(corpus, latest_edits)
    if next_pos is None:
        return existing
    matched_ids = (
        lookup_join(corpus, latest_edits.select("_id"), ["_id"], salt_by=["pos"])
        .select("_id")
        .distinct()
    )
    new_rows = materialize(
        latest_edits.filter("NOT deleted").join(matched_ids, "_id", "left_anti")
    )
    flags = ["deleted", "true AS differs", "true AS changed"]
    numbered = add_row_numbers(new_rows, ["edit_id"], start=next_pos)
    inserted = numbered.selectExpr(
        "pos", *CORPUS_FIELDS, "'inserted' AS change", *flags
    )
    return existing.unionByName(inserted)


def _apply_edits_to_existing_rows(
    corpus: DataFrame, latest_edits: DataFrame
) -> DataFrame:
    changes = latest_edits.select(
        "_id", F.struct("title", "text", "deleted").alias("edit")
    )
    same_fields = F.expr("edit.title <=> title AND edit.text <=> text")
    same_input = build_model_input("edit.title", "edit.text") == build_model_input()
    return lookup_join(corpus, changes, ["_id"], salt_by=["pos"], how="left").select(
        "pos",
        "_id",
        F.expr("IF(edit IS NULL, title, edit.title) AS title"),
        F.expr("IF(edit IS NULL, text, edit.text) AS text"),
        F.expr("IF(edit IS NULL, 'kept', 'updated') AS change"),
        F.expr("edit.deleted IS TRUE AS deleted"),
        (F.isnotnull("edit") & ~same_fields).alias("differs"),
        (F.isnotnull("edit") & ~same_input).alias("changed"),
    )
