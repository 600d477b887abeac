"""File formats and the reader and writer options needed for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """Spark writer and reader options for a file format."""

    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# ISO 8601 with microseconds. Timestamps without a time zone are UTC throughout the library.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}

# Quotes are escaped by doubling, as in RFC 4180.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FILE_FORMATS = {
    "parquet": FileFormat(),
    "json": FileFormat(
        {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
        {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    ),
    # Nulls are written as empty fields and empty strings as "". The reader distinguishes them only
    # if `nullValue` is a sentinel that never appears in the data.
    "csv": FileFormat(
        _CSV_OPTIONS,
        {
            **_CSV_OPTIONS,
            "mode": "FAILFAST",
            "multiLine": "true",
            "nullValue": uuid.uuid4().hex,
        },
    ),
}
