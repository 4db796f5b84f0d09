"""Eight synthetic log payloads and their hand-computed expected metrics."""

from tests.support import make_timestamp, make_payload

_FIRST_SERIES_TAGS = {"phn": "h1", "shn": "o1", "cachegroup": "g1", "cdn": "c1"}

PAYLOADS = [
    make_payload(make_timestamp(), pssc=200, b=100, ttms=10, **_FIRST_SERIES_TAGS),
    # Last millisecond of the window, with a string timestamp and quoted numbers.
    make_payload(
        pssc="200",
        b="50",
        ttms=15,
        **_FIRST_SERIES_TAGS,
        **{"@timestamp": "2024-01-01T00:00:59.999Z"}
    ),
    # Start of the next window, with fractional values.
    make_payload(make_timestamp(1), pssc=404, b=12.9, ttms=7.9, **_FIRST_SERIES_TAGS),
    # No status code, so it is excluded from the status count only.
    make_payload(
        make_timestamp(1, 1),
        crc="HIT",
        b=5,
        ttms=1,
        **_FIRST_SERIES_TAGS | {"phn": "h2"}
    ),
    # Late-arriving event that updates the first host's cache group and CDN.
    make_payload(
        make_timestamp(0, 1),
        pssc=200,
        b=1,
        ttms=5,
        **_FIRST_SERIES_TAGS | {"cachegroup": "g2", "cdn": "c2"}
    ),
    make_payload(
        cqtq=None, pssc=200, b=9, ttms=9, **_FIRST_SERIES_TAGS | {"cachegroup": "g9"}
    ),
    make_payload(pssc=200, b=9, ttms=9, **_FIRST_SERIES_TAGS),
    "not json",
]

# Enriched series, window, value_long and value_double.
POINTS = [
    (
        "count_crc,crc=HIT,phn=h2,shn=o1,cachegroup=g1,cdn=c1",
        make_timestamp(1),
        1,
        None,
    ),
    (
        "count_pssc,pssc=200,phn=h1,shn=o1,cachegroup=g2,cdn=c2",
        make_timestamp(0),
        3,
        None,
    ),
    (
        "count_pssc,pssc=404,phn=h1,shn=o1,cachegroup=g2,cdn=c2",
        make_timestamp(1),
        1,
        None,
    ),
    ("mean_ttms,phn=h1,shn=o1,cachegroup=g2,cdn=c2", make_timestamp(0), None, 10.0),
    ("mean_ttms,phn=h1,shn=o1,cachegroup=g2,cdn=c2", make_timestamp(1), None, 7.0),
    ("mean_ttms,phn=h2,shn=o1,cachegroup=g1,cdn=c1", make_timestamp(1), None, 1.0),
    ("sum_b,phn=h1,shn=o1,cachegroup=g2,cdn=c2", make_timestamp(0), 151, None),
    ("sum_b,phn=h1,shn=o1,cachegroup=g2,cdn=c2", make_timestamp(1), 12, None),
    ("sum_b,phn=h2,shn=o1,cachegroup=g1,cdn=c1", make_timestamp(1), 5, None),
]
POINT_COLUMNS = ("series", "window_start", "value_long", "value_double")

FIRST_SUM_LINE = (
    "sum_b,phn=h1,shn=o1,cachegroup=g2,cdn=c2 value=151 1704067200000000000"
)
FIRST_SUM_ID = "6fe4d943ea6b13e3ddf633013f4bb7efd813ccd6"
