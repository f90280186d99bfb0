"""Scraped broker-holding pages and symbol drop-downs.

The markup is parsed with Spark's regular-expression and higher-order array
functions on executors; no HTML library and no Python UDF is involved. Each
holdings table is *transposed*: in a ``<tr>`` the first ``<th>`` names a
field (``Broker``, ``Quantity``) and the ``<td>`` cells hold its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import strip_tags, strip_whitespace

# End tags of rows and cells are optional in HTML: the next row or cell, or the end of the table, ends them too.
_ROW = r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|</?t(?:head|body|foot|able)\b|\z)"
_HEADER = r"(?is)<th\b[^>]*>(.*?)(?=</?t[hd]\b|\z)"
_CELL = r"(?is)<td\b[^>]*>(.*?)(?=</?t[hd]\b|\z)"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_HAS_HEADER = r"(?is)<th\b"

# An <li> whose class attribute holds the drop-down option class as a whole
# token; group 3 is the option's inner markup.
OPTION_PATTERN = r"""(?is)<li\b[^>]*\bclass\s*=\s*["']([^"']*\s)?select2-results__option(\s[^"']*)?["'][^>]*>(.*?)</li>"""

PAGE_ROW_COLUMNS = ["page_id", "broker", "quantity", "type", "symbol", "period_range", "scraped_at"]


def _text(col: Column) -> Column:
    return strip_whitespace(strip_tags(col))


def table_fields(html: Column) -> Column:
    """array<struct<name, values>>: the named rows of a transposed table, in document order.

    Commented-out markup is left out.
    """
    rows = F.regexp_extract_all(F.regexp_replace(html, _COMMENT, ""), F.lit(_ROW), 1)
    named = F.filter(rows, lambda r: r.rlike(_HAS_HEADER))
    return F.transform(
        named,
        lambda r: F.struct(
            _text(F.regexp_extract(r, _HEADER, 1)).alias("name"),
            F.transform(F.regexp_extract_all(r, F.lit(_CELL), 1), _text).alias("values"),
        ),
    )


def field_values(fields: Column, name: str) -> Column:
    """Values of the last row named ``name`` (a repeated field keeps its last row); NULL if absent."""
    matching = F.filter(fields, lambda f: f["name"] == name)
    return F.when(F.size(matching) > 0, F.element_at(matching, -1)["values"])


def _holdings(html: Column) -> tuple[Column, Column]:
    """(pairs, problem): broker/quantity pairs of one table and why it is malformed, if it is."""
    fields = table_fields(html)
    brokers = field_values(fields, "Broker")
    quantities = field_values(fields, "Quantity")
    problem = F.when(
        brokers.isNotNull() & quantities.isNotNull() & (F.size(brokers) != F.size(quantities)),
        F.format_string("%d brokers but %d quantities", F.size(brokers), F.size(quantities)),
    )
    no_quantities = F.transform(F.coalesce(brokers, F.array().cast("array<string>")), lambda b: F.struct(b.alias("b"), F.lit(None).cast("string").alias("q")))
    paired = F.transform(
        F.arrays_zip(brokers.alias("b"), quantities.alias("q")),
        lambda z: F.struct(z["b"].alias("b"), z["q"].alias("q")),
    )
    pairs = F.when(brokers.isNull(), F.array().cast("array<struct<b:string,q:string>>")).when(
        quantities.isNull(), no_quantities
    ).otherwise(paired)
    return pairs, problem


def broker_page_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected pages) from landed buyer and seller tables.

    A page is rejected whole, with a reason, when either table lists a
    different number of brokers and quantities. Quantities lose their
    thousands commas; text that is then not a number ('-', blank) is NULL,
    as is every quantity of a table without a Quantity row.
    """
    buy_pairs, buy_problem = _holdings(F.col("buyer_html"))
    sell_pairs, sell_problem = _holdings(F.col("seller_html"))
    reason = F.concat_ws(
        "; ",
        F.when(buy_problem.isNotNull(), F.concat(F.lit("buyer table: "), buy_problem)),
        F.when(sell_problem.isNotNull(), F.concat(F.lit("seller table: "), sell_problem)),
    )
    parsed = pages.select(
        "page_id", "symbol", "period_range", "scraped_at",
        buy_pairs.alias("_buy"), sell_pairs.alias("_sell"), F.nullif(reason, F.lit("")).alias("reason"),
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("page_id", "symbol", "period_range", "reason")
    sides = F.array(
        F.struct(F.lit("Buy").alias("type"), F.col("_buy").alias("pairs")),
        F.struct(F.lit("Sell").alias("type"), F.col("_sell").alias("pairs")),
    )
    accepted = (
        parsed.where(F.col("reason").isNull())
        .select("page_id", "symbol", "period_range", "scraped_at", F.inline(sides))
        .select("page_id", "symbol", "period_range", "scraped_at", "type", F.explode("pairs").alias("_p"))
        .select(
            "page_id",
            F.col("_p.b").alias("broker"),
            F.regexp_replace(F.col("_p.q"), ",", "").try_cast("decimal(18,4)").alias("quantity"),
            "type",
            "symbol",
            strip_whitespace(F.col("period_range")).alias("period_range"),
            "scraped_at",
        )
    )
    return accepted, rejected


def symbol_options(menus: DataFrame) -> DataFrame:
    """The symbols each landed drop-down offers, in document order.

    ``position`` counts every option of the menu from 1, the placeholder
    included; options that are blank after trimming blanks, tabs and line
    breaks, or that contain 'Select Symbol', are then dropped.
    """
    options = F.regexp_extract_all(F.col("html"), F.lit(OPTION_PATTERN), 3)
    listed = menus.select("menu_id", F.posexplode(options).alias("_pos", "_inner"))
    return listed.select(
        "menu_id", (F.col("_pos") + 1).cast("int").alias("position"), _text(F.col("_inner")).alias("symbol")
    ).where((F.col("symbol") != "") & ~F.col("symbol").contains("Select Symbol"))


# Reference SQL (DuckDB) over the raw ``symbol_menus`` table.

def _strip_sql(expr: str) -> str:
    text = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")):
        text = f"replace({text}, '{entity}', '{char}')"
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


SYMBOL_MENU_SQL = f"""
SELECT menu_id, position, symbol FROM (
  SELECT menu_id, CAST(position AS INTEGER) AS position, {_strip_sql('inner_html')} AS symbol FROM (
    SELECT menu_id, generate_subscripts(opts, 1) AS position, unnest(opts) AS inner_html FROM (
      SELECT menu_id, regexp_extract_all(html, '{OPTION_PATTERN.replace("'", "''")}', 3) AS opts FROM symbol_menus
    )
  )
) WHERE symbol <> '' AND NOT contains(symbol, 'Select Symbol')
"""
