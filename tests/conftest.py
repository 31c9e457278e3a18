import datetime
import decimal
import random

import pytest

from reviewprep.operators.joins import BROADCAST_LIMIT_SETTING
from reviewprep.session import build_session, session_settings
from tests.support import data_dir, review, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "reviewprep-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The test tables are too small to benefit from large memory pages.
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate tables that exceed the broadcast threshold at scale."""
    limits = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write small synthetic tables with nulls, ties, duplicates, unknown ids and degenerate splits."""
    pick = random.Random(7).choice
    texts = [
        None,
        "",
        " ",
        "!!!",
        "<b></b>",
        "日本",
        "null",
        "\\N",
        "a<b\nc>d",
        "x! " * 40,
        "Gut é",
    ]
    texts += [
        "lamp",
        "Lamp",
        "<i>Lamp</i>",
        'say "hi",\r\nok',
        "\uff21",
        "\U0001d400",
        "w" * 250,
    ]
    flags = [None, "", "Y", "Y", "N", "N", "y", "Y "]
    dates = [None, datetime.date(1970, 1, 1), datetime.date(2099, 12, 31)]
    dates += [datetime.date(2023, 1, day) for day in range(1, 9)]
    timestamps = [
        datetime.datetime(2023, 3, 31, 23, 59, 59),
        datetime.datetime(2023, 4, 1),
    ]
    timestamps += [
        datetime.datetime(2023, 1, 16, 12),
        datetime.datetime(2024, 2, 29, 5),
    ]
    reviews = [
        review(
            _c0=pick([None, 2**40, *range(60)]),
            product_id=pick(
                [None, "", "a", "A ", *["A"] * 12, *"BCDEFGHIJKLMNOPQRSTU"]
            ),
            product_parent=pick([None] * 150 + list(range(-2, 150))),
            product_title=pick(texts),
            vine=pick(flags),
            verified_purchase=pick(flags),
            review_headline=pick(texts),
            review_body=pick(texts),
            review_date=pick(dates),
            marketplace_id=pick([None, -1, 0, 1, 1, 2, 2, 3, 4]),
            product_category_id=pick([None, 99, 0, 0, 1, 3, 6, 28]),
            helpful=pick([None, True, True, False, False]),
            split=pick(["train", "train", "validation", "test"]),
            loaded_at=pick(timestamps),
        )
        for _ in range(400)
    ]
    reviews += reviews[:25]
    # Add an all-null split, a split with empty texts, and one whose mode id drifts over time.
    reviews += [
        dict.fromkeys(review()) | {"split": "void", "loaded_at": timestamps[0]}
    ] * 2
    reviews += [
        review(split="mute", review_headline="", review_body="?", review_date=None)
    ] * 2
    reviews += [
        review(
            split="drift",
            marketplace_id=key,
            loaded_at=datetime.datetime(2023, month, 1),
        )
        for key, month in [(9, 1), (None, 1), (1, 4), (1, 4), (9, 10), (9, 10)]
    ]
    details = [
        {
            "review_id": pick([None, -5, *range(40)]),
            "split": split,
            "star_rating": pick([None, 1, 5]),
            "photo_count": pick([None, None, 0]),
            "view_count": pick([None, 2, 10]),
            "price_paid": pick(
                [None, decimal.Decimal("0.00"), decimal.Decimal("9.99")]
            ),
            "reading_seconds": pick(
                [None, float("nan")] + [1.5, 0.1] * (split != "test")
            ),
            "reviewer_score": pick([None, float("nan"), 0.0, 7.25]),
            "device": pick([None, "", " ", "Phone", "phone"]),
            "edited": pick([None] + [True, False] * (split != "validation")),
            "member_since": pick(dates),
            "checked_at": pick([None, *timestamps]),
        }
        for split in ["train", "validation", "test"] * 25
    ]
    details.append(details[0] | {"reviewer_score": float("inf")})
    return write_tables(tmp_path_factory.mktemp("odd-tables"), reviews, details)


@pytest.fixture(params=["sample", "odd"])
def tables(request, odd_tables):
    return data_dir("sf0.01") if request.param == "sample" else odd_tables
