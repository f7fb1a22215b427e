"""Addresses of the web pages that documents come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def address_path(url: str | Column = "url") -> Column:
    """Host and path of an address as a file path: without scheme, query, fragment and end slashes."""
    return F.regexp_replace(F.regexp_replace(url, "^[A-Za-z]+://|[?#].*$", ""), "/+$", "")


def page_addresses(pages: DataFrame) -> DataFrame:
    """``shown, url``: the address of the page that shows each document.

    An address ends in the id of the document that its page shows. Of several pages the first by
    address counts; pages whose address ends otherwise show none.
    """
    number = F.regexp_extract(address_path(), r"/(\d{1,18})(\.html?)?$", 1)
    return pages.select(number.alias("number"), "url").where("number <> ''").groupBy(F.col("number").cast("long").alias("shown")).agg(F.min("url").alias("url"))
