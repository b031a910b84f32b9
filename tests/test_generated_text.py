"""Compare the HTML parser and text rules with independent implementations on thousands of generated inputs."""

import random
import re
from html import escape
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from haggle.functions.markup import extract_item_links, extract_product_parts
from haggle.queries import QUERIES
from haggle.settings import CARE_WORDS, CONDITION_TAGS
from tests.support import (
    assert_matches_reference_sql,
    create_data_folder,
    evaluate,
    feed_row,
)

BLOCK_TAGS = ["div", "article", "h1", "main", "ul", "li", "p", "br"]
OPENING_TAGS = [
    *BLOCK_TAGS,
    "span",
    "img",
    'img src="https://img.example/{n}"',
    'a href="/product/{n}"',
    'div class="x col-span-1"',
    'span class="col-span-12 absolute"',
]
RESULT_GRID_TEMPLATE = (
    '<main><div class="w-full text"><ul class="grid">{}</ul></div></main>'
)


def generate_markup(rng, depth=0, parent_tag=None):
    """Generate random well-formed HTML that can also be parsed as XML."""
    fragments = []
    for _ in range(rng.randrange(5 - depth)):
        opening_tag = rng.choice(OPENING_TAGS).format(n=rng.randrange(100))
        tag_name = opening_tag.split()[0]
        if tag_name in ("br", "img"):
            fragments.append(f"<{opening_tag}/>")
        elif tag_name != parent_tag:
            fragments.append(
                f"<{opening_tag}>{generate_markup(rng, depth + 1, tag_name)}</{tag_name}>"
            )
        fragments.append(
            rng.choice(
                ["", " ", "가\n나", "a ", "&#160;b", escape("<p>&"), "<!-- <h1> -->"]
            )
        )
    return "".join(fragments)


def extract_visible_text(element):
    def delimit_blocks(node):
        inner_text = (node.text or "") + "".join(
            delimit_blocks(child) + (child.tail or "") for child in node
        )
        return f"|{inner_text}|" if node.tag in BLOCK_TAGS else inner_text

    if element is None or element.tag == "document":
        return None
    return "\n".join(
        line.strip()
        for line in re.sub(r"\s+", " ", delimit_blocks(element)).split("|")
        if line.strip()
    )


def first_of_class(root, class_name):
    descendants = [] if root is None else root.findall(".//*")
    return next(
        (
            element
            for element in descendants
            if class_name in element.get("class", "").split()
        ),
        None,
    )


def test_product_page_parsing_matches_element_tree(spark):
    rng = random.Random(8)
    pages = [generate_markup(rng) for _ in range(3000)]
    expected = []
    for page in pages:
        root = ElementTree.fromstring(f"<document>{page}</document>")
        parents = {child: parent for parent in root.iter() for child in parent}
        gallery = first_of_class(root, "col-span-1")
        images = [] if gallery is None else gallery.findall(".//img")
        expected.append(
            (
                extract_visible_text(root.find(".//article")),
                extract_visible_text(parents.get(parents.get(root.find(".//h1")))),
                bool(images),
                images[0].get("src") if images else None,
                extract_visible_text(first_of_class(gallery, "absolute")),
            )
        )
    assert all(map(any, zip(*expected)))
    assert (
        evaluate(
            spark,
            extract_product_parts(F.lit("https://market.example/"), "text"),
            pages,
        )
        == expected
    )


def test_search_page_parsing_matches_element_tree(spark):
    rng = random.Random(9)
    pages = [RESULT_GRID_TEMPLATE.format(generate_markup(rng)) for _ in range(3000)]
    items_per_page = [ElementTree.fromstring(page).iter("li") for page in pages]
    expected = [
        [next((link.get("href") for link in item.iter("a")), None) for item in items]
        for items in items_per_page
    ]
    assert evaluate(spark, extract_item_links("text"), pages) == expected


@pytest.fixture(scope="module")
def scrambled_tables(spark, tmp_path_factory):
    rng = random.Random(10)
    separators = [
        "",
        "",
        " ",
        "  ",
        "\t",
        "\n",
        "\r",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]

    def generate_text(tokens, max_tokens):
        return "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randint(1, max_tokens))
        )

    title_tokens = [
        "아이폰",
        "아이폰14",
        "iPHONE13",
        "14",
        "13",
        "Pro",
        "프로",
        "MAX",
        "맥스",
        "plus",
        "미니",
        "1",
        "128",
        "２",
    ]
    body_tokens = [
        *CONDITION_TAGS[1:],
        *CARE_WORDS,
        *["배터리"] * 4,
        "있",
        "정도",
        "까지",
        "%",
        "퍼",
        "100",
        "64",
        "８",
        "7",
        "😊",
    ]
    number_tokens = [
        "0",
        "00",
        "20",
        "250000",
        "2147483648",
        "+",
        "-",
        ".",
        ".5",
        ",",
        "e",
    ]
    date_parts = [
        ["2023", "2020", "2005", "1900", "24"],
        ["00", "02", "10", "13", "2"],
        ["00", "20", "29", "31", "1"],
    ]
    return create_data_folder(
        tmp_path_factory.mktemp("scrambled"),
        posts=[
            (
                row_id,
                generate_text(title_tokens, 5),
                generate_text(body_tokens, 12),
                1,
                None,
                None,
                0,
            )
            for row_id in range(20_000)
        ],
        feed_app=[
            feed_row(
                price=generate_text(number_tokens, 3),
                upload_date=".".join(map(rng.choice, date_parts)),
            )
            for _ in range(5_000)
        ],
    )


@pytest.mark.parametrize(
    "name",
    ["classify_model", "feature_list", "battery_health", "cast_numeric", "parse_date"],
)
def test_text_rules_match_reference_sql_on_random_text(spark, scrambled_tables, name):
    assert_matches_reference_sql(
        QUERIES[name](spark, scrambled_tables), name, scrambled_tables
    )
