"""Tests that only high-cardinality predictors are encoded with a join."""

import pytest

from lapwright.models.encoding import Encoding, build_one_hot_slots, with_one_hot_slots
from lapwright.sources.scratch import stage
from tests.support import assert_rows, get_physical_plan

PREDICTORS = ["driver", "compound", "rainfall"]


@pytest.fixture(scope="module")
def laps(spark):
    # The invalid UTF-8 label is deliberate. Laps with id >= 40 are excluded from training and have unseen labels.
    compound_expr = "IF(id < 40, array('SOFT', string(X'FF'), NULL)[int(id % 3)], 'WET') AS compound"
    return stage(
        spark.range(42).selectExpr(
            "id", "string(100 + id) AS driver", compound_expr, "id % 2 = 1 AS rainfall"
        )
    )


def test_one_hot_encoding_joins_only_driver_lookup(laps):
    encoded_df = with_one_hot_slots(
        laps, build_one_hot_slots(laps.filter("id < 40"), PREDICTORS), PREDICTORS
    )
    assert get_physical_plan(encoded_df).count("Join") == 1
    expected_train_rows = [
        (n, 44, [n, *([40 + n % 3] if n % 3 < 2 else []), 42 + n % 2])
        for n in range(40)
    ]
    assert_rows(
        encoded_df.select("id", "slot_count", "hot_slots"),
        [*expected_train_rows, (40, 44, [42]), (41, 44, [43])],
    )


def test_model_input_encoding_joins_only_driver_lookup(laps):
    encoding = Encoding.learn(laps.filter("id < 40"), ["id"], PREDICTORS)
    inputs_df = encoding.encode(laps).select(encoding.inputs())
    assert get_physical_plan(inputs_df).count("Join") == 1
    assert_rows(
        inputs_df,
        [([n, min(n, 40), n % 3 if n < 40 else 2, n % 2],) for n in range(42)],
    )
