"""Reading the desk's raw feeds and writing warehouse tables."""

from deskware.sources.feeds import FEED_NAMES, FEED_SCHEMAS, Feeds, load_raw_feeds, read_feed, read_csv_feed
from deskware.sources.tables import read_table, write_table

__all__ = [
    "FEED_NAMES",
    "FEED_SCHEMAS",
    "Feeds",
    "load_raw_feeds",
    "read_csv_feed",
    "read_feed",
    "read_table",
    "write_table",
]
