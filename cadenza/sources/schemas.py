"""Declared schemas of the store's eleven raw tables.

Every read goes through these schemas, so a file whose columns or types drift is
caught at load time instead of silently changing results. Money is
``decimal(18,2)``, timestamps carry no time zone, ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TEXT = T.StringType()
_MONEY = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "invoice_line": _schema(
        ("invoice_line_id", _ID), ("invoice_id", _ID), ("track_id", _ID),
        ("unit_price", _MONEY), ("quantity", T.IntegerType())),
    "invoice": _schema(
        ("invoice_id", _ID), ("customer_id", _ID), ("invoice_date", _TS),
        ("billing_address", _TEXT), ("billing_city", _TEXT), ("billing_state", _TEXT),
        ("billing_country", _TEXT), ("billing_postal_code", _TEXT), ("total", _MONEY),
        ("recorded_at", _TS)),
    "store_customer": _schema(
        ("customer_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT),
        ("company", _TEXT), ("address", _TEXT), ("city", _TEXT), ("state", _TEXT),
        ("country", _TEXT), ("postal_code", _TEXT), ("phone", _TEXT), ("fax", _TEXT),
        ("email", _TEXT), ("support_rep_id", _ID)),
    "track": _schema(
        ("track_id", _ID), ("name", _TEXT), ("album_id", _ID), ("media_type_id", _ID),
        ("genre_id", _ID), ("composer", _TEXT), ("milliseconds", _ID), ("bytes", _ID),
        ("unit_price", _MONEY)),
    "album": _schema(("album_id", _ID), ("title", _TEXT), ("artist_id", _ID)),
    "artist": _schema(("artist_id", _ID), ("name", _TEXT)),
    "genre": _schema(("genre_id", _ID), ("name", _TEXT)),
    "media_type": _schema(("media_type_id", _ID), ("name", _TEXT)),
    "employee": _schema(
        ("employee_id", _ID), ("last_name", _TEXT), ("first_name", _TEXT), ("title", _TEXT),
        ("reports_to", _ID), ("birth_date", _TS), ("hire_date", _TS), ("city", _TEXT),
        ("state", _TEXT), ("country", _TEXT), ("phone", _TEXT), ("email", _TEXT)),
    "playlist": _schema(("playlist_id", _ID), ("name", _TEXT)),
    "playlist_track": _schema(("playlist_id", _ID), ("track_id", _ID)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The first column of each table is its key.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Every reference between store tables: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("playlist_track", "track_id", "track", "track_id"),
)
