"""Fixed parameters of the app's rules.

The refresh margin and the paging defaults are the values the app itself uses;
the ranking windows are the provider's three time ranges as we define them.
"""

from __future__ import annotations

from datetime import datetime, timezone

# The instant the batch jobs treat as "now": 2025-07-01 00:00:00 UTC.
AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

# A provider token is refreshed when it expires within this many milliseconds.
REFRESH_MARGIN_MS = 300_000

# App sessions last 48 hours.
SESSION_TTL_SECONDS = 172_800

# Paging defaults when a request leaves limit or offset out or empty.
DEFAULT_PAGE_LIMIT = 10
DEFAULT_PAGE_OFFSET = 0

# Ranking windows in days before AS_OF, by the provider's range names.
TIME_RANGES = {"short_term": 28, "medium_term": 180, "long_term": 365}
MEDIUM_TERM_DAYS = TIME_RANGES["medium_term"]

# The two API routes that the request log records.
TOP_TRACKS_PATH = "/api/music/me/top/tracks"
CURRENT_USER_PATH = "/api/auth/me"

# Outcome labels of the sign-in batch.
CREATED = "created"
UPDATED = "updated"
REJECTED_INVALID = "rejected_invalid"
REJECTED_DUPLICATE_EMAIL = "rejected_duplicate_email"

# Outcome labels of request authentication, in the order the rules apply.
NO_TOKEN = "No token provided"
INVALID_TOKEN = "Invalid token"
USER_NOT_FOUND = "User not found"
OK = "ok"
BAD_PAGE = "bad_page"

# Outcome labels of the refresh run.
REFRESHED = "refreshed"
NOT_DUE = "not_due"
REFRESH_FAILED = "refresh_failed"
