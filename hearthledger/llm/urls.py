"""Column expressions that extract URL components. Each is empty if the URL has no ``://``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from hearthledger.llm.words import lower_ascii

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return lower_ascii(regexp_extract(url, _HOST_PATH_QUERY, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return regexp_extract(url, _HOST_PATH_QUERY, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, including the leading ``?``, up to ``#``."""
    return regexp_extract(url, _HOST_PATH_QUERY, 3)
