"""Tests for HTML table extraction. The malformed markup is synthetic test data."""

import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf, transform

from tallyhouse.functions import html_text
from tallyhouse.plans.weather.queries import html_table_scan
from tallyhouse.sources.inputs import Inputs
from tests.brute_force import parse_html_tables
from tests.samples import make_df, write_input_folder
from tests.support import assert_same_rows

CASES = {
    None: [],
    "<table><tr><td colspan=1500>x": [[["x"] * 1500]],
    "<p>no tables</p><tablet>": [],
    "<table></table><table><tr></table>": [[], [[]]],
    "<TABLE BORDER=1><TR><TH>a<TD ALIGN=right>b\n<TR><TD>c": [[["a", "b"], ["c"]]],
    "<!-- <table><tr><td>x --><script>'<table><tr><td>y'</SCRIPT><table><tr><td>z<!-- <td> --></table>": [
        [["z"]]
    ],
    "<table><thead><tr><th>h</thead>stray<tbody><tr><td>d</td>stray</tbody></table>after": [
        [["h"], ["d"]]
    ],
    "<table><tr><td>&nbsp; a&nbsp;:\n\t<b>b</b> &#160;<td>&lt;b&gt;&amp;lt;<td><td>1 < 2": [
        [["a\xa0: b", "<b>&lt;", "", "1 < 2"]]
    ],
    """<table><tr><td title="a>b colspan=3" data-colspan=2>x<td colspan=0>y<td COLSPAN = '2'>z""": [
        [["x", "y", "z", "z"]]
    ],
    "<table><tr><td rowspan=2 colspan=2>a<td>b<td rowspan=9>c<tr><td>d<tr><td>e<td>f<td>g</table>": [
        [["a", "a", "b", "c"], ["a", "a", "d", "c"], ["e", "f", "g", "c"]]
    ],
    "<table><tr><td>a<td>b<td rowspan=2>c<tr><td>d</table>": [
        [["a", "b", "c"], ["d", "", "c"]]
    ],
    """<table><caption>x<td>y<tr><td title="a<b" colspan=2><a href="?q=">z</a><td class='c'>""": [
        [["z", "z", ""]]
    ],
    "<table><tr><td>a&#10;&Tab;b\f\rc&#13;<td>&amp;nbsp;</table><tr><td>outside": [
        [["a b c", "&nbsp;"]]
    ],
    "<table><tr><td><span>a</span><td>2020-0": [[["a", "2020-0"]]],
}


def grids(html, *positions):
    """Extract a page's tables as nested arrays of cell text."""
    flat_grids = html_text.extract_table_grids(html, *positions)
    return transform(
        flat_grids, lambda grid: transform(html_text.rows(grid), html_text.cells)
    )


def test_parses_malformed_markup(spark):
    pages = make_df(spark, [(html,) for html in CASES], "html string")
    assert dict(pages.select("html", grids("html")).collect()) == CASES


def test_random_tables_match_reference_parser(spark):
    rng = random.Random(11)
    texts = (
        "a",
        "\N{EURO SIGN}",
        " ",
        "\r\n",
        "\t",
        "&nbsp;",
        "&amp;",
        "&#10;",
        "<b>",
        "</b>",
        "<br/>",
        "<!-- <td> -->",
    )
    start_tags = (
        "<td>",
        "<TH>",
        "<td align=right>",
        '<td title="<tr>">',
        "<td colspan='2'>",
    )

    def make_cell():
        return (
            rng.choice(start_tags)
            + "".join(rng.choices(texts, k=rng.randrange(6)))
            + rng.choice(["", "</td>x"])
        )

    def make_row():
        return (
            "<tr>"
            + "".join(make_cell() for _ in range(rng.randrange(4)))
            + rng.choice(["", "</tr>\n"])
        )

    def make_table():
        return (
            "<table>"
            + "".join(make_row() for _ in range(rng.randrange(4)))
            + "</table>between"
        )

    pages = [
        "".join(make_table() for _ in range(rng.randrange(3))) for _ in range(1000)
    ]
    actual = (
        make_df(spark, [(page,) for page in pages], "html string")
        .coalesce(1)
        .select("html", grids("html"))
    )
    assert dict(actual.collect()) == {page: parse_html_tables(page) for page in pages}


def test_selects_tables_by_position(spark):
    pages = make_df(
        spark,
        [("".join(f"<table><tr><td>{n}</table></table>" for n in range(4)),)],
        "html string",
    )
    assert tuple(
        pages.select(grids("html", 1, 1), grids("html", 2), grids("html", 5)).first()
    ) == (
        [[["1"]]],
        [[["2"]], [["3"]]],
        [],
    )


def test_unterminated_tags_do_not_take_quadratic_time(spark):
    tag_prefixes = "<td ", "<b ", "<tr a='", "<table ", "<!--", "<script "
    pathological_pages = [
        ("<table><tr><td>" + prefix * 100_000,) for prefix in tag_prefixes
    ]
    start_time = time.monotonic()
    make_df(spark, pathological_pages, "html string").select(grids("html")).collect()
    assert time.monotonic() - start_time < 30


def test_stored_pages_match_reference_parser(spark, folder):
    expected = [
        (page["page_id"], table_idx, row_idx, len(grid), cells)
        for page in pq.read_table(f"{folder}/station_pages.parquet").to_pylist()
        for table_idx, grid in enumerate(parse_html_tables(page["html"] or ""))
        for row_idx, cells in enumerate(grid)
    ]
    assert_same_rows(html_table_scan(spark, folder), expected)


def test_arrow_batches_of_pages_have_bounded_byte_size(spark, tmp_path):
    records = [{"page_id": page_id, "html": "x" * 100_000} for page_id in range(200)]
    pages = Inputs(
        spark.newSession(), write_input_folder(tmp_path, station_pages=records)
    ).pages()
    batch_bytes = arrow_udf(lambda html: pa.array([html.nbytes] * len(html)), "bigint")
    sizes = [size for (size,) in pages.select(batch_bytes("html")).collect()]
    assert len(sizes) == 200 and max(sizes) < 5_000_000


def test_page_batching_limits_size_without_splitting_pages():
    pages = ["a" * 200_000, None, "b" * 200_000, "c" * 200_000, "d" * 900_000, "e", ""]
    batches = [
        batch.to_pylist() for batch in html_text._iter_page_batches(pa.array(pages))
    ]
    assert batches == [pages[:3], pages[3:4], pages[4:5], pages[5:]]
