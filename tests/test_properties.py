"""Properties of the marts on small generated observation sets with nulls, NaN, repeats and odd codes."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from statmart.plans import marts
from statmart.schema import OBSERVATION_SCHEMA

CODES = st.sampled_from(["DE", "de", " DE", "FR", None])
CHANNELS = st.sampled_from(["WEB", "POS", None, "web"])
PERIODS = st.sampled_from(["2022-S1", "2022-S2", "2022", None])
UNITS = st.sampled_from(["PN", "EUR", None])
VALUES = st.one_of(st.none(), st.just(float("nan")), st.integers(-40, 400).map(lambda i: i / 4))

ROW = st.tuples(CODES, CHANNELS, PERIODS, UNITS, VALUES)


def _frame(spark, rows):
    names = [f.name for f in OBSERVATION_SCHEMA.fields]
    full = []
    for area, channel, period, unit, value in rows:
        r = dict.fromkeys(names)
        r.update(KEY="K", REF_AREA=area, TYP_TRNSCTN="CT", INTTN_CHNNL=channel, PYMNT_SYSTM="S1",
                 TIME_PERIOD=period, UNIT_MEASURE=unit, OBS_VALUE=value, TYP_INFO=1, DECIMALS=2, UNIT_MULT=6)
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def _present(v):
    return v is not None and not math.isnan(v)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=30))
def test_mart_properties(spark, rows):
    obs = _frame(spark, rows)
    shift = marts.online_shift(obs).collect()
    # Parts add up to their total; shares of a non-zero total sum to 100 within rounding.
    groups = {}
    for r in shift:
        groups.setdefault((r["TIME_PERIOD"], r["UNIT_MEASURE"]), []).append(r)
    for members in groups.values():
        total = members[0]["total_value"]
        assert math.isclose(sum(m["channel_value"] for m in members), total, abs_tol=1e-9)
        if total != 0:
            assert abs(sum(m["share_pct"] for m in members) - 100) <= 0.005 * len(members) + 1e-9
        else:
            assert all(m["share_pct"] is None for m in members)
    # The type grain and the country grain add up to the same totals per period and unit.
    by_type, by_country = {}, {}
    for r in marts.eu_trend(obs).collect():
        key = (r["TIME_PERIOD"], r["UNIT_MEASURE"])
        by_type[key] = by_type.get(key, 0.0) + r["total_value"]
    for r in marts.country_map(obs).collect():
        key = (r["TIME_PERIOD"], r["UNIT_MEASURE"])
        by_country[key] = by_country.get(key, 0.0) + r["total_value"]
    assert by_type.keys() == by_country.keys()
    for key in by_type:
        assert math.isclose(by_type[key], by_country[key], abs_tol=1e-9)
    # Brute force: one group per exact (period, unit) with a present value.
    expected = {(p, u) for _, _, p, u, v in rows if _present(v)}
    assert set(by_type) == expected
    # Repartitioning changes nothing.
    again = sorted(map(tuple, marts.online_shift(obs.repartition(5)).collect()), key=repr)
    assert again == sorted(map(tuple, shift), key=repr)
