"""The standard metrics and lookups for the access logs of a content delivery network.

Log fields: ``phn`` cache host, ``shn`` origin host, ``pssc`` response status, ``crc`` cache
result, ``b`` bytes sent, ``ttms`` milliseconds to serve, ``chi`` client address, ``cachegroup``
the host's group and ``cdn`` the group's network.
"""

from pathlib import Path

from minutemill.spec import Lookup, Metric, Spec
from minutemill.spec_file import load_spec

HOST_GROUP_LOOKUP = Lookup("phn_to_cachegroup", key="phn", value="cachegroup")
GROUP_NETWORK_LOOKUP = Lookup("cachegroup_to_cdn", key="cachegroup", value="cdn")
HOST_UPSTREAM_LOOKUP = Lookup("phn_to_upstream", key="phn", value="upstream")
HIERARCHY = (HOST_GROUP_LOOKUP, GROUP_NETWORK_LOOKUP)

_HIERARCHY_NAMES = tuple(lookup.name for lookup in HIERARCHY)
STATUS_COUNT = Metric(
    "count_pssc", "count", None, ("pssc", "phn", "shn"), _HIERARCHY_NAMES
)
CACHE_RESULT_COUNT = Metric(
    "count_crc", "count", None, ("crc", "phn", "shn"), _HIERARCHY_NAMES
)
BYTES_SUM = Metric("sum_b", "sum", "b", ("phn", "shn"), _HIERARCHY_NAMES)
SERVE_TIME_MEAN = Metric("mean_ttms", "mean", "ttms", ("phn", "shn"), _HIERARCHY_NAMES)

STANDARD = Spec(
    (STATUS_COUNT, CACHE_RESULT_COUNT, BYTES_SUM, SERVE_TIME_MEAN), HIERARCHY
)

# Pre-filter for the regional deployment: maps each field to the text it must contain.
REGIONAL_FILTER = {"type": "custom_ats_2", "cachegroup": "us-ga-atlanta"}

# Standard metric tables have one column per tag, null where a metric lacks the tag.
TAGS = ("pssc", "crc", "phn", "shn")
ENRICHED_TAGS = (*TAGS, "cachegroup", "cdn")
SERIES = ("measurement", *TAGS)
POINT = (*SERIES, "window_start")


def bundled_spec(name: str, home: str) -> Spec:
    """Load a specification from ``minutemill/specs``, resolving its paths under ``home``."""
    return load_spec(
        Path(__file__).parent / "specs" / f"{name}.yml", {"MINUTEMILL_HOME": home}
    )
