"""Landed responses, scraped pages, drop-downs and CSV drops."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickwise.operators.quotes import type_quotes
from tickwise.schemas import QUOTE_NUMERIC_COLUMNS
from tickwise.sources import pages
from tickwise.sources.broker_csv import read_broker_csv
from tickwise.sources.tables import read_table

PAYLOAD_SCHEMA = "payload_id bigint, fetched_at timestamp, body string"


def _numeric_by_value_spark(df):
    return df.select(*[F.col(c).cast("decimal(38,10)").alias(c) if c in QUOTE_NUMERIC_COLUMNS else F.col(c) for c in df.columns])


def _numeric_by_value_sql(sql, columns):
    cols = ", ".join(f"CAST({c} AS DECIMAL(38,10)) AS {c}" if c in QUOTE_NUMERIC_COLUMNS else c for c in columns)
    return f"SELECT {cols} FROM ({sql})"


def test_symbol_menu(spark, duck, small_dir):
    assert_same(pages.symbol_options(read_table(spark, small_dir, "symbol_menus")), duck, pages.SYMBOL_MENU_SQL)


def _page(pid, buyer, seller):
    return (pid, "AAA", " 2024-01-07 to 2024-01-11 ", "2024-01-12T18:00:05.123456", buyer, seller)


PAGE_SCHEMA = "page_id bigint, symbol string, period_range string, scraped_at string, buyer_html string, seller_html string"


def test_broker_pages(spark):
    # Made-up scraped tables covering the layouts the parser must handle.
    good = "<table><tr class='head'><td colspan='3'>Top brokers</td></tr><tr><th> Broker </th><td>58</td><td>007</td></tr><tr><th>Quantity</th><td>\n 1,200 </td><td>-</td></tr></table>"
    repeated = "<table><tr><th>Broker</th><td>1</td></tr><tr><th>Quantity</th><td>5</td></tr><tr><th>Quantity</th><td>9</td></tr></table>"
    short = "<table><tr><th>Broker</th><td>1</td><td>2</td></tr><tr><th>Quantity</th><td>5</td></tr></table>"
    no_quantity = "<table><tr><th>Broker</th><td>3</td></tr></table>"
    rows = spark.createDataFrame(
        [_page(1, good, repeated), _page(2, short, good), _page(3, no_quantity, ""), _page(4, "", "")], PAGE_SCHEMA
    )
    accepted, rejected = pages.broker_page_rows(rows)
    got = sorted((r["page_id"], r["type"], r["broker"], r["quantity"]) for r in accepted.collect())
    assert got == [
        (1, "Buy", "007", None),
        (1, "Buy", "58", Decimal("1200.0000")),
        (1, "Sell", "1", Decimal("9.0000")),
        (3, "Buy", "3", None),
    ]
    assert [r["page_id"] for r in rejected.collect()] == [2]
    assert {r["period_range"] for r in accepted.collect()} == {"2024-01-07 to 2024-01-11"}


def test_broker_pages_with_open_or_commented_cells(spark):
    # Made-up tables: end tags left out, rows in sections, and a commented-out cell.
    unclosed = "<table><tr><th>Broker<td>58<td>7\n<tr><th>Quantity<td>1,200<td> - </table>"
    mixed = "<table><tbody><TR><TH>Broker</TH><td>1<td><b>2</b></td><!-- <td>3</td> --></TR><tr><th>Quantity<td>5</td><td>6</tbody></table><p>after</p>"
    accepted, rejected = pages.broker_page_rows(spark.createDataFrame([_page(1, unclosed, mixed)], PAGE_SCHEMA))
    got = sorted((r["type"], r["broker"], r["quantity"]) for r in accepted.collect())
    assert got == [("Buy", "58", Decimal(1200)), ("Buy", "7", None), ("Sell", "1", Decimal(5)), ("Sell", "2", Decimal(6))]
    assert rejected.isEmpty()


def test_symbol_menu_tokens(spark):
    # Made-up drop-down markup: a placeholder, padded options, a blank and a look-alike class.
    html = (
        '<ul class="select2-results__options"><li class="select2-results__option">Select Symbol</li>'
        '<li class="select2-results__option" role="option">\n  AAA\t</li><li class="select2-results__option"> </li>'
        "<li class='x select2-results__option y'>BBB</li><li class=\"select2-results__option--highlighted\">ZZZ</li>"
        '<li class="select2-results__option">AAA</li></ul>'
    )
    got = pages.symbol_options(spark.createDataFrame([(1, html)], "menu_id bigint, html string")).collect()
    assert [(r["position"], r["symbol"]) for r in got] == [(2, "AAA"), (4, "BBB"), (5, "AAA")]


def test_broker_csv_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "broker_holding_2024-01-12.csv"), "w", encoding="utf-8") as f:
        f.write("Broker,Quantity,Type,Symbol,Period Range, Scraped_At\n")
        f.write("007,1200.5,Buy,AAA,2024-01-07 to 2024-01-11,2024-01-12T18:00:05.1\n")
        f.write("58,, Sell,AAA,2024-01-07 to 2024-01-11,2024-01-12T18:00:05.1\n")
    with open(os.path.join(folder, "broker_holding_2024-01-19.csv"), "w", encoding="utf-8") as f:
        f.write("SYMBOL,broker, Period_Range ,Scraped_At\n")
        f.write("BBB,9,2024-01-14 to 2024-01-18,2024-01-19T18:00:00.0\n")
    with open(os.path.join(folder, "broker_holding_2024-01-26.csv"), "w", encoding="utf-8") as f:
        f.write("Broker,Quantity,Type,Symbol,Period Range, Scraped_At\n")
    rows = sorted(read_broker_csv(spark, folder).collect(), key=lambda r: (r["file_date"], r["broker"]))
    assert [(r["broker"], r["quantity"], r["type"], r["file_date"].isoformat()) for r in rows] == [
        ("007", Decimal("1200.5000"), "Buy", "2024-01-12"),
        ("58", None, " Sell", "2024-01-12"),
        ("9", None, "", "2024-01-19"),
    ]
    with pytest.raises(FileNotFoundError):
        read_broker_csv(spark, os.path.join(folder, "missing"))


def test_pages_round_trip_broker_rows(spark, small_dir):
    """Render broker_feed rows of one scrape as transposed tables, then parse them back."""
    feed = read_table(spark, small_dir, "broker_feed")
    newest = feed.agg(F.max("scraped_at")).first()[0][:10]
    rows = feed.where(F.substring("scraped_at", 1, 10) == newest).where(F.col("quantity").isNotNull())
    rows = rows.where(F.col("type").isin("Buy", "Sell"))
    # Made-up markup in the shape the scraped site uses; one page per symbol, period and scrape time.
    keyed = rows.withColumn("_i", F.monotonically_increasing_id())

    def table(side):
        part = keyed.where(F.col("type") == side)
        return part.groupBy("symbol", "period_range", "scraped_at").agg(
            F.concat(
                F.lit("<table><tr><th>Broker</th>"),
                F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("_i", "broker"))), lambda x: F.concat(F.lit("<td>"), x["broker"], F.lit("</td>")))),
                F.lit("</tr><tr><th>Quantity</th>"),
                F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("_i", "quantity"))), lambda x: F.concat(F.lit("<td> "), F.format_number(x["quantity"], 4), F.lit(" </td>")))),
                F.lit("</tr></table>"),
            ).alias(f"{side.lower()}_html")
        )

    pages_df = (
        table("Buy")
        .join(table("Sell"), ["symbol", "period_range", "scraped_at"], "full_outer")
        .select(
            F.monotonically_increasing_id().alias("page_id"), "symbol", "period_range", "scraped_at",
            F.coalesce("buy_html", F.lit("")).alias("buyer_html"), F.coalesce("sell_html", F.lit("")).alias("seller_html"),
        )
    )
    accepted, rejected = pages.broker_page_rows(pages_df)
    assert rejected.count() == 0
    expected = rows.select("broker", "quantity", "type", "symbol", F.trim("period_range").alias("period_range"), "scraped_at")
    got = accepted.select("broker", "quantity", "type", "symbol", "period_range", "scraped_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
