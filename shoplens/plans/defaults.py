"""Default parameters of the reports: one mid-span day, one keyword, one page."""

import datetime as dt

#: Report day used when a caller names none.
DAY = dt.date(2024, 3, 10)
#: Keyword used when a caller names none.
KEYWORD = "Blue Jacket"
#: One-based page and its size for the paged search.
PAGE = 2
PAGE_SIZE = 10
#: Width, in seq units, of one launch batch in the batch counts.
BATCH_WIDTH = 1000
