"""Row identity and tokenising shared by the operators of this package.

Ids in crawled tables can be NULL or repeat with another text. A row is
therefore known by its id and a 63-bit hash of its text; rows that agree in
both hold the same text, so any result for one holds for the other. Ids must be
whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that ``keyed`` adds.
KEY = ["_id", "_text_key"]

#: Maps A-Z to a-z and every ASCII character that is no letter or digit to a space. In UTF-8 all bytes of
#: other characters are 0x80 or more, so ``translate(WORDS).split()`` yields the words of an encoded text.
WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def row_key(doc_id: Column, text: Column) -> list[Column]:
    """``_id`` (NULL: 0) and ``_text_key``, which also tells a NULL id (it is odd then) from 0 and a NULL text from an empty one."""
    hashed = F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())
    return [
        F.coalesce(doc_id.cast("bigint"), F.lit(0)).alias("_id"),
        hashed.bitwiseAND(~1).bitwiseOR(doc_id.isNull().cast("bigint")).alias("_text_key"),
    ]


def own_id() -> Column:
    """The id that a row key was made from, NULL included."""
    return F.when(F.col("_text_key").bitwiseAND(1) == 0, F.col("_id"))


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The row key and the text as ``_bytes`` (UTF-8; NULL: empty); no other column, so no name can clash."""
    body = F.coalesce(docs[text], F.lit("")).cast("binary").alias("_bytes")
    return docs.select(*row_key(docs[doc_id], docs[text]), body)


def packed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every column of ``docs`` inside the struct ``_row``, beside the row key; ``select("_row.*")`` undoes it."""
    return docs.select(*row_key(docs[doc_id], docs[text]), F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
