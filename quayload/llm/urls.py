"""Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from quayload.llm.rows import text_or_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host() -> Column:
    """Return the text between the first ``://`` and the path, query or fragment, lowercasing A-Z."""
    host = regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Return the text between the host and the query or fragment."""
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)
