"""Registry of the four threat feeds. To add one, subclass ``Feed`` and list it in ``FEEDS``."""

from collections.abc import Iterable

from iocflow.feeds.abuse import AbuseFeed
from iocflow.feeds.base import Feed
from iocflow.feeds.cves import CveFeed
from iocflow.feeds.pulses import PulseFeed
from iocflow.feeds.verdicts import VerdictFeed

ABUSE, PULSES, VERDICTS, CVES = FEEDS = (
    AbuseFeed(),
    PulseFeed(),
    VerdictFeed(),
    CveFeed(),
)


def select_feeds(sources: Iterable[str] | None = None) -> tuple[Feed, ...]:
    """Return the named feeds in ``FEEDS`` order, or all feeds if no names are given."""
    requested = set(sources or ())
    known = [feed.name for feed in FEEDS]
    if unknown := requested.difference(known):
        raise ValueError(f"unknown sources {sorted(unknown)}; choose from {known}")
    return tuple(feed for feed in FEEDS if not requested or feed.name in requested)
