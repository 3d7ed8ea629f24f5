import pytest

from fraudsieve.frames import create_small_dataframe
from fraudsieve.operators.scaling import Scaler
from fraudsieve.plans.preparation import scaler_fit
from fraudsieve.storage.releases import get_current_release
from tests.support import FEATURES, INF, NAN


def test_scaler_uses_population_stddev_and_handles_constant_and_all_null_features(
    spark,
):
    vectors = [
        [1.0, 0.1, None],
        [2.0, 0.1, NAN],
        [3.0, 0.1, INF],
        [4.0, None, None],
        [NAN, -INF, None],
    ]
    df = create_small_dataframe(
        spark, [(vector,) for vector in vectors], "features array<double>"
    )
    scaler = Scaler.fit(df, ["varied", "constant", "it's ${absent}\\"])
    assert scaler.features == ("varied", "constant", "it's ${absent}\\")
    assert scaler.means == (2.5, 0.1, None)
    assert scaler.scales == pytest.approx((1.118034, 1, 1))

    scaled_vectors = [row.features for row in scaler.transform(df).collect()]
    assert scaled_vectors[0] == [pytest.approx(-1.341641), 0.0, None]
    assert scaled_vectors[4] == [None, None, None]


def test_saved_statistics_load_at_full_precision(spark, odd_dir, tmp_path):
    fitted_stats = (
        scaler_fit(spark, odd_dir, str(tmp_path)).orderBy("feature_no").collect()
    )
    scaler = Scaler.from_table(get_current_release(spark, str(tmp_path)).read("scaler"))
    assert scaler == Scaler(
        tuple(FEATURES),
        tuple(row.mean for row in fitted_stats),
        tuple(row.scale for row in fitted_stats),
    )
    assert Scaler.from_table(scaler.to_table(spark)) == scaler
