"""The model store: current saves, completeness, fit-or-load, parameters."""

import json
import os
from datetime import datetime, timezone

import pytest

from fareflow.operators.regression import LinearModel
from fareflow.plans.model_jobs import fit_or_load
from fareflow.sources.model_store import STORE_SCHEMA, ModelStore, store_params, store_status


def meta(label, version="4.0.1"):
    return json.dumps(
        {
            "class": "org.apache.spark.ml.regression.LinearRegressionModel",
            "timestamp": 1700000000456,
            "sparkVersion": version,
            "uid": "LinearRegression_0001",
            "paramMap": {"featuresCol": "features", "labelCol": label},
            "defaultParamMap": {"regParam": 0.0, "elasticNetParam": 0.0, "fitIntercept": True, "solver": "auto",
                                "loss": "squaredError", "labelCol": "label"},
        }
    )


def at(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


@pytest.fixture
def store(spark, scratch):
    # Saves made up for the test, including a truncated metadata text and a tie on saved_at.
    rows = [
        (1, "models/fare_model", at(1), meta("fare_amount"), [1.5], 4.0),
        (2, "models/fare_model", at(3), meta("fare_amount"), [1.75], 3.0),
        (3, "models/trend", at(2), meta("avg_fare"), [0.1, 0.2], 20.0),
        (4, "models/trend", at(5), meta("avg_fare"), None, None),
        (5, "models/broken", at(1), meta("fare_amount")[:60], [1.0], 1.0),
        (6, "models/tie", at(4), meta("fare_amount"), [2.0], 1.0),
        (7, "models/tie", at(4), meta("fare_amount"), [3.0, 1.0], 1.0),
    ]
    path = os.path.join(scratch, "given")
    spark.createDataFrame(rows, STORE_SCHEMA).write.parquet(path)
    return ModelStore(spark, [path], os.path.join(scratch, "own"))


def test_status(store):
    got = {r["path"]: r.asDict() for r in store_status(store.table()).collect()}
    assert got["models/fare_model"]["current_model_id"] == 2 and got["models/fare_model"]["action"] == "load"
    assert got["models/fare_model"]["saves"] == 2
    assert got["models/trend"]["current_model_id"] == 4 and not got["models/trend"]["complete"]
    assert got["models/broken"]["action"] == "fit"
    assert got["models/tie"]["current_model_id"] == 7 and not got["models/tie"]["complete"]


def test_fit_or_load_loads_a_complete_save(store):
    model = fit_or_load(store, "models/fare_model", lambda: pytest.fail("must not fit"))
    assert model.source == "loaded" and model.coefficients == (1.75,) and model.intercept == 3.0


def test_fit_or_load_fits_over_an_incomplete_save_then_loads(store):
    fitted = LinearModel(("hour_of_day", "minute_of_hour"), (0.5, -0.25), 12.0, "avg_fare")
    first = fit_or_load(store, "models/trend", lambda: fitted)
    assert first.source == "fitted" and first.coefficients == (0.5, -0.25)
    second = fit_or_load(store, "models/trend", lambda: pytest.fail("must not fit twice"))
    assert second.source == "loaded" and second.coefficients == (0.5, -0.25) and second.intercept == 12.0


def test_loading_an_incomplete_save_fails(store):
    with pytest.raises(ValueError, match="models/broken"):
        store.load("models/broken")


def test_params(store):
    got = {r["model_id"]: r.asDict() for r in store_params(store.table()).collect()}
    assert 5 not in got
    assert got[1]["label_col"] == "fare_amount" and got[1]["features_col"] == "features"
    assert got[1]["reg_param"] == 0.0 and got[1]["fit_intercept"] is True and got[1]["solver"] == "auto"
    assert got[4]["n_coefficients"] is None and got[3]["n_coefficients"] == 2
    assert got[1]["saved_ms"] == 1700000000456 and got[1]["spark_version"] == "4.0.1"


def test_training_save_records_used_and_excluded_rows(spark, data_root):
    from fareflow.plans.context import Inputs
    from fareflow.plans.model_jobs import FARE_FIELDS, train_fare_model

    inputs = Inputs(spark, f"{data_root}/odd", "training-counts")
    model = train_fare_model(inputs)
    typed = inputs.history_typed(FARE_FIELDS)
    valid = typed.where("distance IS NOT NULL AND fare IS NOT NULL").count()
    assert model.extras == {"rows": valid, "excluded": typed.count() - valid}
    store = inputs.model_store()
    store.save("models/fare_model", model)
    saved = json.loads(store.current("models/fare_model")["metadata"])
    assert saved["trainingSummary"] == model.extras
