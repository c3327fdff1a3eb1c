"""Extract the curriculum hierarchy from the denormalized question bank rows."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from logweave.functions.sql_text import string_literal
from logweave.functions.values import join_path_levels
from logweave.graph.shapes import CHAPTER, LEVELS, SUBCHAPTER, TEXTBOOK
from logweave.operators.shaping import drop_null_rows, fan_out
from logweave.schemas import QUESTION_BANK_SCHEMA

PATH_COLUMNS = ("textbook_version", "textbook", "chapter", "subchapter")
CONTENT_COLUMNS = ("id", "knowledge_point", "problem", "question_type", "difficulty")

# Labels whose nodes are named by their path, mapped to the columns that make up that path.
PATH_COLUMNS_BY_LABEL = {
    TEXTBOOK.name: PATH_COLUMNS[:2],
    CHAPTER.name: PATH_COLUMNS[:3],
    SUBCHAPTER.name: PATH_COLUMNS,
}

# The `prepare_bank_rows` column that names each level in reports. Questions are named by id.
NAME_COLUMN_BY_LABEL = {level.name: level.columns.get("name", "id") for level in LEVELS}


def prepare_bank_rows(bank_df: DataFrame, separator: str = "-") -> DataFrame:
    """Drop rows with nulls and add the path names of the textbook, chapter and subchapter."""
    path_names = {
        NAME_COLUMN_BY_LABEL[label]: join_path_levels(*columns, separator=separator)
        for label, columns in PATH_COLUMNS_BY_LABEL.items()
    }
    return drop_null_rows(bank_df, QUESTION_BANK_SCHEMA.names).withColumns(path_names)


def build_hierarchy_edges(prepared_df: DataFrame) -> DataFrame:
    """Return the distinct `parent` and `child` names of adjacent levels, with the parent's `label`."""
    projections = [
        {"label": string_literal(label), "parent": parent, "child": child}
        for (label, parent), (_, child) in pairwise(NAME_COLUMN_BY_LABEL.items())
    ]
    return fan_out(prepared_df, *projections).distinct()
