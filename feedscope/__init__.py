"""Product analytics for the event logs of an app with a news feed and a messenger."""

from feedscope.functions.dates import Period
from feedscope.session import build_session

__all__ = ["Period", "build_session"]
