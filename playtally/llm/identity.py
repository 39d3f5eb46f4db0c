"""Document keys that let operators join results back without carrying the text through shuffles.

Ids can be null or duplicated, so the key combines a document's id with a hash of its text. Rows that
match on both are treated as the same document.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.support import unique_column_name


class DocumentColumns(NamedTuple):
    """The names of a document's id and text columns."""

    id_col: str = "doc_id"
    text_col: str = "text"

    @property
    def key(self) -> Column:
        """The composite key column ``doc``, which is never null and sorts by id, with null ids last."""
        doc_id = F.col(self.id_col)
        return F.struct(
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("id"),
            F.xxhash64(self.text_col).alias("hash"),
        ).alias("doc")

    def join(self, docs: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
        """Join ``docs`` to ``metadata`` on the document key, dropping the ``doc`` key column of ``metadata``."""
        key_col = unique_column_name(docs, "doc")
        return docs.join(
            metadata.withColumnRenamed("doc", key_col), self.key == F.col(key_col), how
        ).drop(key_col)
