"""What the text operators share: word splitting, ASCII lower case, checkpoints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import new_run_folder, shared_root

#: A word is a run of anything but space, tab, line feed, vertical tab, form
#: feed and carriage return.  Python's ``bytes.split()`` splits the same way.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str) -> Column:
    """The text column, with NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later steps read the files, so a lost executor costs a read and not the
    work that made them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet into the shared work folder and read again.

    Takes less room than a checkpoint, and the planner knows its size.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
