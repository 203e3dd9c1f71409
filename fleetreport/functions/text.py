"""Text rules for names, upload types and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrase that marks a server-generated removal notice; matched ignoring case.
REMOVAL_NOTICE_PHRASE = "server side removal detected"

# Upload types as compared after removing trailing spaces and lower-casing.
DETAILS_TYPE = "details"
SUMMARY_TYPE = "summary"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Grouping key for dealer names: trailing spaces removed, lower-cased.

    Leading spaces and accents are kept, so ``Café`` and ``Cafe`` differ.
    """
    return F.lower(F.rtrim(col(c)))


def type_key(c: Column | str = "report_type") -> Column:
    return F.lower(F.rtrim(col(c)))


def is_details(c: Column | str = "report_type") -> Column:
    """True for service-download uploads (``Details`` in any case, trailing spaces allowed)."""
    return type_key(c) == F.lit(DETAILS_TYPE)


def type_class(c: Column | str = "report_type") -> Column:
    """``details``, ``summary``, NULL for a NULL type, else ``other``."""
    k = type_key(c)
    return (F.when(k.isNull(), F.lit(None).cast("string"))
            .when(k == DETAILS_TYPE, F.lit(DETAILS_TYPE))
            .when(k == SUMMARY_TYPE, F.lit(SUMMARY_TYPE))
            .otherwise(F.lit("other")))


def is_removal_notice(c: Column | str = "comment") -> Column:
    """True when the comment holds the removal-notice phrase in any case; NULL for NULL."""
    return F.lower(col(c)).contains(REMOVAL_NOTICE_PHRASE)


def is_service_download(report_type: Column | str = "report_type",
                        comment: Column | str = "comment",
                        imported: Column | str = "imported") -> Column:
    """A ``Details`` upload with a non-null comment that is not a removal notice.

    A NULL comment disqualifies the upload; an empty one does not.
    """
    return (col(imported).isNotNull()
            & F.coalesce(is_details(report_type), F.lit(False))
            & col(comment).isNotNull()
            & ~is_removal_notice(comment))


def one_line(c: Column | str = "comment") -> Column:
    """Each line feed replaced by one space; carriage returns stay."""
    return F.replace(col(c), F.lit("\n"), F.lit(" "))
