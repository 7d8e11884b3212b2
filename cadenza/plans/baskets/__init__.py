"""Product affinity: genres, albums and artists bought on the same invoice.

The ``basket_*`` analyses list each qualifying basket's contents by name (so
namesakes merge and a line with an unknown item gives a NULL row); the
``*_pairs`` analyses count co-occurring pairs by id; ``genre_association_rules``
turns genre pairs into cross-selling rules. Invoice headers are not needed:
lines are grouped by their invoice_id after being reduced to distinct
(invoice, item) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cadenza.sources.store import Store

# Playlist rows whose pairs one task makes: playlists are longer than baskets, so each row
# has many more pairs.
PLAYLIST_ROWS = 10_000


def _line_tracks(s: Store) -> DataFrame:
    return s.lines().select("invoice_id", "track_id")


def _track_album(s: Store) -> DataFrame:
    return s.tracks().select("track_id", "album_id", "genre_id")


def _genre_items(s: Store) -> DataFrame:
    return _line_tracks(s).join(_track_album(s), "track_id").select("invoice_id", "genre_id")
