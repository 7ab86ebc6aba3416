"""A small hand-made page-view log with known answers.

The lines are invented for the tests; each exercises one rule.
"""

from __future__ import annotations

GOLDEN_FILE = "pagecounts-20260302-000000-000"

GOLDEN_LINES = [
    "en Main_Page 250 1000",          # bucket 2
    "de Main_Page 120 900",           # same title, another project
    "en Main_Street 30 100",          # shared word
    "en New_York_New_York 99 100",    # repeated words; top of bucket 0
    "en New_York 100 100",            # bucket 1, not popular
    "en New_Page 101 100",            # just popular
    "en Crash_dummy 5 10",            # 'dummy' is an ordinary word
    "en _Main__Page_ 7 10",           # empty tokens
    "en Internationalization 40 10",  # 20 characters: counted, no feature
    "en Special:Search 9000 10",      # invalid title that can be averaged
    "en Caf%C3%A9 3 10",              # invalid title, no decoding
    "en Broken_Views n/a 10",         # vocabulary only
    "en Too_Few 5",                   # three fields
    "en Too_Many 5 10 extra",         # five fields
    "fr Main_Page 50 xyz  ",          # trailing spaces and a bad fourth field
    "en Huge 3000000000 10",          # over 32 bits
]


def golden_lines(spark, lines=None, file_name=GOLDEN_FILE):
    rows = [(file_name, i + 1, line, None) for i, line in enumerate(lines or GOLDEN_LINES)]
    return spark.createDataFrame(
        rows, "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP")
