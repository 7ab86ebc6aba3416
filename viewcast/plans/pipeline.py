"""Building blocks shared by the jobs: log records, training, popular titles.

Every function takes the landed lines table (``file_name, line_no, line``)
and returns a lazy DataFrame or a trained model. Line copies are removed
after filters and projections, where the shuffle is narrowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.operators.corpus import vocabulary
from viewcast.operators.features import (
    DEFAULT_MAX_LEN,
    DEFAULT_WIDTH,
    popular_records,
    valid_title_records,
    view_buckets,
)
from viewcast.operators.model import Model, train_model
from viewcast.sources.logs import LOG_PREFIX, log_lines, once_per_line, parse_lines
from viewcast.session import reliable_checkpoint


def log_records(lines: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """Typed four-field records of the log files, copies not yet removed."""
    return parse_lines(log_lines(lines, prefix))


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid-title records, each line once: ``file_name, line_no, title, views``.

    Views stay nullable: the vocabulary counts lines whatever their views.
    """
    valid = valid_title_records(log_records(lines))
    return once_per_line(valid.select("file_name", "line_no", "title", "views"))


def training_records(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Bucketed training records, each line once."""
    return once_per_line(view_buckets(log_records(lines), width))


def shared_valid_records(lines: DataFrame) -> DataFrame:
    """Valid-title records, each line once, checkpointed to the shared folder.

    Jobs that need the vocabulary, the model and the popular titles of one
    log read the log, parse it and remove copies once; the checkpoint also
    spares a lost executor from recomputing the log.
    """
    return reliable_checkpoint(valid_records(lines))


def vocab_size_of(valid: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> int:
    """``V``: distinct 1-to-``max_len``-character words of valid titles; views ignored."""
    return vocabulary(valid, max_len).count()


def train_on_valid(valid: DataFrame, width: int = DEFAULT_WIDTH, max_len: int = DEFAULT_MAX_LEN,
                   vocab_size: int | None = None) -> Model:
    """Train from valid records that hold each line once (see :func:`valid_records`)."""
    v = vocab_size_of(valid, max_len) if vocab_size is None else vocab_size
    return train_model(view_buckets(valid, width), v, width, max_len)


def train_on_log(lines: DataFrame, width: int = DEFAULT_WIDTH, max_len: int = DEFAULT_MAX_LEN,
                 vocab_size: int | None = None) -> Model:
    """Train the model on a log. ``vocab_size`` defaults to the log's own ``V``.

    The log is parsed and de-duplicated once into a compressed Parquet table
    of valid records; the vocabulary and the training counts each read only
    the columns they need from it, instead of parsing the raw lines twice.
    """
    return train_on_valid(shared_valid_records(lines), width, max_len, vocab_size)


def popular_from_valid(valid: DataFrame) -> DataFrame:
    """The popular-title list from valid records that hold each line once."""
    return popular_records(valid).select("title")


def pick_titles(lines: DataFrame) -> DataFrame:
    """The popular-title list: one title per distinct valid line with views above 100."""
    popular = popular_records(log_records(lines)).select("file_name", "line_no", "title")
    return once_per_line(popular).select("title")


def log_titles(lines: DataFrame) -> DataFrame:
    """Distinct valid titles of the log."""
    return valid_title_records(log_records(lines)).select("title").distinct()


def records_with_views(lines: DataFrame) -> DataFrame:
    """Records that can be averaged: title and 64-bit views, copies not yet removed."""
    return log_records(lines).select("file_name", "line_no", "title", "views").where(
        F.col("views").isNotNull())
