"""Example-based parser tests. All titles and fields are synthetic, including the malformed ones."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from resaleworks.functions import draws, fields, titles
from resaleworks.runtime import create_small_df

BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"


def model(title):
    return titles.resolve_single_model(titles.extract_model_mentions(title))


def shipping(text):
    return fields.null_above_shipping_cap(fields.parse_shipping_quote(text))


def recent_at_noon(text):
    return fields.is_recent(fields.sale_date(text), datetime(2026, 10, 1, 12))


def recent_at_midnight(text):
    return fields.is_recent(fields.sale_date(text), datetime(2026, 10, 1))


EXPECTED_BY_FUNCTION = {
    model: {
        "Apple iPhone 15 Pro Max 1TB": "15 Pro Max",
        "IPHONE13MINI": None,
        "iphone\xa013 - MINI": "13 Mini",
        "iPhone XS-Max": "XS Max",
        "iPhone 12 Pro-Max": "12 Pro",
        "iPhone 13 Promax": "13 Pro Max",
        "iPhone 13 Professional": "13 Pro",
        "iPhone 16E": "16e",
        "iPhone 11e": "11e",
        "iPhone air": "Air",
        "iPhone 8 64GB/128GB": "8",
        "iPhone 14 pro, iphone 14 PRO": "14 Pro",
        "iPhone 12/12 Pro": None,
        "iPhone X / XS": None,
        "iPhone 11Pro": None,
        "iPhone 18": None,
        "İphone 12": None,
        "": None,
        None: None,
    },
    titles.model_family: {"13 Pro Max": "13", " \t16e ": "16e", "": None, None: None},
    titles.storage_gb: {
        "6GB RAM 1TB": 1024,
        "256GB/64 gb": 64,
        "128/256GB": 256,
        "A0512\xa0GBx": 512,
        "1128GB 12TB": None,
        "9" * 40 + "GB 2tb": 2048,
        "99GB": None,
        None: None,
    },
    titles.carrier_status: {
        "(UNLOCKED)": "Unlocked",
        "sim_unlocked": "Locked",
        "éunlocked": "Locked",
        f"{BOLD_A}unlocked": "Locked",
        f"unlocked{BOLD_A}": "Locked",
        "\N{FIRE}unlocked\N{FIRE}": "Unlocked",
        "xunlocked unlocked": "Unlocked",
        "unloc\N{KELVIN SIGN}ed": "Locked",
        None: "Locked",
    },
    titles.sealed: {"factory-Sealed": 1, "unsealed": 0, "sealed2": 0, None: 0},
    titles.battery_health_pct: {
        "91% BH": 91,
        "batt health: 84%": 84,
        "BATT-100 %": 100,
        "2088 % batteryx": 88,
        "50% batt": 50,
        "49% batt": None,
        "101% bh": None,
        "BH 91%": None,
        "91% battle": None,
        "20% batt, 91% BH": None,
        None: None,
    },
    titles.mentions_brand: {"my IPHONEs": True, "i phone": False, None: False},
    titles.is_accessory: {
        "90% Battery": True,
        "charger/cable": True,
        "Box Only": True,
        "box  only": False,
        "two cases": False,
        "recovered showcase": False,
        None: False,
    },
    titles.is_damaged: {
        "uncracked": True,
        "No FaceID": True,
        "no  face id": False,
        None: False,
    },
    titles.is_lot: {
        "LOT of 3": True,
        "12\xa0units": True,
        "x 12pcs": True,
        "A12pcs": False,
        "lots": False,
        "pilot": False,
        None: False,
    },
    fields.price_cad: {
        "C $1,082.36": 1082.36,
        "-$7.": 7,
        ",.5": 0.5,
        "C $90 TO C $150": None,
        "Sorry, ask: C $300": None,
        "Tap to see price": None,
        None: None,
    },
    shipping: {
        "+C $39.07 shipping estimate": 39.07,
        "FREE Shipping over $50": 0,
        "$10 to $20 shipping": 10,
        "+C $500.00 shipping": 500,
        "+C $500.01 shipping": None,
        "Shipping, tracked: C $22": None,
        "Free pickup": None,
        None: None,
    },
    fields.sale_date: {
        "3 Nov 2025": date(2025, 11, 3),
        " 03\xa0 NOV\t2025\n": date(2025, 11, 3),
        "29 Feb 2024": date(2024, 2, 29),
        "31 Feb 2026": None,
        "0 Jan 2026": None,
        "1 Jan 0000": None,
        "3 Sept 2025": None,
        "3 anf 2025": None,
        "2025-11-03": None,
        "": None,
        None: None,
    },
    recent_at_noon: {
        "2 Oct 2025": True,
        "1 Oct 2025": False,
        "1 Jan 2099": True,
        "soon": True,
    },
    recent_at_midnight: {"1 Oct 2025": True, "30 Sep 2025": False},
    fields.condition: {
        "For parts or not working": "Parts Only",
        " Used": " Used",
        "": "",
        None: None,
    },
    fields.location: {
        "\xa0japan\u3000": "japan",
        "Åland ": "Åland",
        " \n": "Canada",
        None: "Canada",
    },
    fields.number: {
        " 5. ": 5,
        "-.5": -0.5,
        "+2.5E3": 2500,
        "1e999": None,
        "1,584": None,
        "NaN": None,
        "5d": None,
        "0x1p3": None,
        ".": None,
        None: None,
    },
    fields.count: {
        "12.9": 12,
        "-3.7": -3,
        "2.5e3": 2500,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": 0,
        "3.4K": 0,
        None: 0,
    },
}


@pytest.mark.parametrize(
    "parser", EXPECTED_BY_FUNCTION, ids=lambda parser: parser.__name__
)
def test_parser_returns_expected_values(spark, parser):
    texts_df = create_small_df(
        spark, [{"text": text} for text in EXPECTED_BY_FUNCTION[parser]], "text string"
    )
    assert (
        dict(texts_df.select("text", parser(F.col("text"))).collect())
        == EXPECTED_BY_FUNCTION[parser]
    )


def test_parsers_do_not_truncate_long_titles(spark):
    title = "7" * 200_000 + " " * 200_000 + "iPhone 14 Plus 512GB 88% BH sealed lot"
    text = F.col("text")
    parsed_df = create_small_df(spark, [{"text": title}], "text string").select(
        model(text),
        titles.storage_gb(text),
        titles.battery_health_pct(text),
        titles.is_lot(text),
    )
    assert parsed_df.first() == ("14 Plus", 512, 88, True)


def test_random_draws_match_expected_distributions_and_are_uncorrelated(spark):
    columns = [
        draws.uniform(1, "a", "id"),
        draws.normal(1, "a", "id"),
        draws.normal(1, "b", "id"),
    ]
    uniform, normal_a, normal_b = np.array(
        spark.range(40_000).select(*columns).collect()
    ).T
    assert 0 <= uniform.min() < uniform.max() < 1
    assert np.histogram(uniform, 10)[0] == pytest.approx(4000, rel=0.07)
    assert (normal_a.mean(), normal_a.std()) == pytest.approx((0, 1), abs=0.02)
    assert abs(np.corrcoef(normal_a, normal_b)[0, 1]) < 0.02
