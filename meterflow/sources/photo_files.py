"""Photo files of meter faces, JPEG or PNG, decoded on the executors.

Photos that arrived as rows of a table are first written as files, one for each
row, since Spark decodes images only while it reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_photo_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded photos in and below ``folder``; unreadable files are left out.

    Returns ``path``, ``width``, ``height``, ``channels`` (1 grey, 3 BGR, 4 BGR and alpha)
    and ``data``, the pixels row by row.  ``path`` is the ``photo`` that a folder
    is named after (``photo=...``), if there is one, else the file's own.
    """
    found = (spark.read.format("image").option("dropInvalid", True)
             .option("ignoreCorruptFiles", True).load(folder))
    path = F.col("photo").cast("string") if "photo" in found.columns else F.col("image.origin")
    return found.select(path.alias("path"), "image.width", "image.height",
                        F.col("image.nChannels").alias("channels"), "image.data")


def write_photo_files(photos: DataFrame, folder: str) -> None:
    """Write the ``content`` of every row as a file in a folder named after its ``path``.

    Empty and null contents make no file.  The bytes are written as they are,
    with a line break after them, which image formats ignore.
    """
    (photos.where(F.octet_length("content") > 0)
     .select(F.col("content").cast("string").alias("value"), F.col("path").alias("photo"))
     .write.partitionBy("photo").text(folder))


def unreadable_photos(photos: DataFrame, decoded: DataFrame) -> DataFrame:
    """``path`` and ``reason`` (``empty`` or ``unreadable``) of photos that weren't decoded."""
    reason = F.when(F.coalesce(F.octet_length("content"), F.lit(0)) == 0, "empty").otherwise("unreadable")
    return (photos.join(decoded.select("path"), "path", "left_anti")
            .select("path", reason.alias("reason")))
