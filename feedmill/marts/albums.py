"""Album and photo metrics, aggregated by album and by owner.

The marts take the output of ``photo_totals`` rather than raw photos, so a job scans its largest
table only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.totals import sum_or_zero
from feedmill.operators.joins import salted_join
from feedmill.storage.scratch import materialize


def photo_totals(photos: DataFrame) -> DataFrame:
    """Return the photo count and the total, maximum and average photo size per ``album_id``."""
    return photos.groupBy("album_id").agg(
        F.count("*").alias("photo_count"),
        sum_or_zero("size_kb").alias("total_kb"),
        F.max("size_kb").alias("max_kb"),
        F.avg("size_kb").alias("avg_kb"),
    )


def enrich_albums(albums: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the photo count and the total and maximum photo size to every album row."""
    return _with_totals(albums.select("id", "user_id", "title"), totals).drop("avg_kb")


def album_stats(albums: DataFrame, totals: DataFrame) -> DataFrame:
    """Return photo count, average size and share of the owner's photos, per album and owner.

    The per-album metrics are materialized because they are used twice.
    """
    per_album = materialize(
        _album_owner_totals(albums, totals).drop("total_kb", "max_kb"), "albums"
    )
    owner_totals = per_album.groupBy("user_id").agg(
        F.sum("photo_count").alias("owner_photos")
    )
    return salted_join(per_album, owner_totals, "user_id", "user_id", "left").select(
        "id",
        "user_id",
        "photo_count",
        "avg_kb",
        F.try_divide("photo_count", "owner_photos").alias("owner_share"),
    )


def album_engagement_mart(albums: DataFrame, totals: DataFrame) -> DataFrame:
    """Return album, empty album and photo counts and average photos per album for each owner."""
    return (
        _album_owner_totals(albums.filter(F.col("user_id").isNotNull()), totals)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("album_count"),
            F.count_if(F.col("photo_count") == 0).alias("empty_albums"),
            F.sum("photo_count").alias("total_photos"),
            (F.sum("photo_count") / F.count("*")).alias("photos_per_album"),
        )
    )


def top_albums_per_owner(
    albums: DataFrame, totals: DataFrame, places: int = 3
) -> DataFrame:
    """Return each owner's top non-empty albums by photo count, breaking ties by lowest id.

    Spark applies the rank limit within each task before shuffling by owner, so no single task
    receives all of an owner's albums.
    """
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("photo_count"), "id")
    return (
        _album_owner_totals(albums.filter(F.col("user_id").isNotNull()), totals)
        .filter(F.col("photo_count") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "user_id", "place", F.col("id").alias("album_id"), "photo_count", "total_kb"
        )
    )


def _album_owner_totals(albums: DataFrame, totals: DataFrame) -> DataFrame:
    """Join photo totals to distinct (album, owner) pairs. Co-owners each get the full totals."""
    album_owners = albums.select("id", "user_id").filter(F.col("id").isNotNull())
    return _with_totals(album_owners.distinct(), totals, keys_like=album_owners)


def _with_totals(
    albums: DataFrame, totals: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    joined = salted_join(albums, totals, "id", "album_id", "left", keys_like)
    return joined.fillna(0, ["photo_count", "total_kb"])
