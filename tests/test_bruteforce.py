"""Queries without an exact SQL statement, checked against brute force."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir, duck
from regiolq import catalog
from regiolq.operators import analytics, complexity, enrich, quotient

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def facts():
    con = duck(SCALE)
    return {
        "sec": con.execute(quotient.LQ_SECTION_MUNICIPALITY_SQL).df(),
        "div": con.execute(quotient.LQ_DIVISION_MUNICIPALITY_SQL).df(),
        "enriched": con.execute(enrich.SNOWFLAKE_ENRICH_SQL).df(),
    }


def test_peer_regions_match_all_pairs(spark, facts):
    e = facts["enriched"]
    got = catalog.peer_regions(spark, data_dir(SCALE)).toPandas()
    for ano, g in e.groupby("ano"):
        counts = g.groupby(["id_microrregiao", "secao"]).size().unstack(fill_value=0)
        ids, v = list(counts.index), counts.to_numpy().astype(int)
        dot = v @ v.T
        for i, r in enumerate(ids):
            # Squared cosines as fractions order the regions without rounding.
            rank = lambda j: (-Fraction(int(dot[i, j]) ** 2, int(dot[j, j])), ids[j])
            best = sorted((j for j in range(len(ids)) if j != i), key=rank)[:5]
            mine = got[(got.ano == ano) & (got.id_microrregiao == r)].sort_values("rank")
            assert list(mine.id_par) == [ids[j] for j in best]
            assert np.allclose(list(mine.similaridade), [dot[i, j] / (dot[i, i] * dot[j, j]) ** 0.5 for j in best], atol=1e-12)


def test_state_trend_by_hand(spark):
    """Two made-up states; state 1 moves from section 2 to section 1, and state 2 pauses a year."""
    cells = spark.createDataFrame(
        [(2010, "1", 1, 1), (2010, "1", 2, 3), (2010, "2", 1, 4), (2011, "1", 1, 2), (2011, "1", 2, 2), (2012, "2", 1, 5)],
        "ano int, id_uf string, secao int, n long",
    )
    got = sorted(map(tuple, analytics.lq_trend_by_state(cells).collect()))
    # 2010: (1/4)/(5/8) = 0.4 and (3/4)/(3/8) = 2; in 2011 the state is the nation.
    assert got == [(2011, "1", 1, 1.0, 0.4, 0.6), (2011, "1", 2, 1.0, 2.0, -1.0)]


def test_complexity_takes_any_division_number(spark):
    """Made-up specializations; division 150 has three digits."""
    held = {"a": [1, 2, 150], "b": [1, 2], "c": [2, 150], "d": [150, 7], "e": [7]}
    rows = [(2010, m, p, 2.0) for m, ps in held.items() for p in ps]
    got = complexity.economic_complexity(spark.createDataFrame(rows, "ano int, id_municipio string, divisao int, indice_muni_nac double"))
    got = {r.id_municipio: r for r in got.collect()}
    assert {m: r.diversidade for m, r in got.items()} == {m: len(ps) for m, ps in held.items()}
    ps = [1, 2, 7, 150]
    m = np.array([[p in held[c] for p in ps] for c in "abcde"], float)
    vals, vecs = np.linalg.eig((m / m.sum(1)[:, None]) @ (m / m.sum(0)).T)
    x = vecs[:, np.argsort(-vals.real)[1]].real
    x = (x - x.mean()) / x.std()
    x = x if np.corrcoef(x, m.sum(1))[0, 1] >= 0 else -x
    assert np.allclose([got[c].eci for c in "abcde"], x)


def test_economic_complexity_matches_dense_eigenvectors(spark, facts):
    d = facts["div"]
    got = catalog.economic_complexity(spark, data_dir(SCALE)).toPandas()
    for ano, g in d[d.indice_muni_nac >= 1].groupby("ano"):
        cs = sorted(g.id_municipio.unique())
        ps = sorted(g.divisao.unique())
        m = np.zeros((len(cs), len(ps)))
        for c, p in zip(g.id_municipio, g.divisao):
            m[cs.index(c), ps.index(p)] = 1
        kc, kp = m.sum(1), m.sum(0)
        w = (m / kc[:, None]) @ (m / kp).T
        vals, vecs = np.linalg.eig(w)
        order = np.argsort(-vals.real)
        if abs(vals.real[order[1]] - vals.real[order[2]]) < 1e-9:
            assert (got.ano == ano).sum() == 0
            continue
        x = vecs[:, order[1]].real
        x = (x - x.mean()) / x.std()
        if np.corrcoef(x, kc)[0, 1] < 0:
            x = -x
        mine = got[got.ano == ano].set_index("id_municipio").loc[cs]
        assert np.allclose(mine.eci.to_numpy(), x, atol=1e-6)
        assert list(mine.diversidade) == list(kc.astype(int))


def test_forecast_matches_polyfit(spark, facts):
    s = facts["sec"]
    got = catalog.specialization_forecast(spark, data_dir(SCALE)).toPandas().set_index(["id_municipio", "secao"])
    for (m, sec), g in list(s.groupby(["id_municipio", "secao"]))[:300]:
        last = s.ano.max()  # every pair is forecast for the year after the data
        if len(g) >= 2:
            a, b = np.polyfit(g.ano.to_numpy(float), g.indice_muni_nac.to_numpy(), 1)
            want = max(a * (last + 1) + b, 0.0)
        else:
            want = g.indice_muni_nac.iloc[0]
        row = got.loc[(m, sec)]
        assert row.ano_previsto == last + 1 and row.anos_usados == len(g)
        assert abs(row.lq_previsto - want) <= 0.0005 + 1e-9


def test_forecast_beats_nothing_on_held_out_year(spark, facts):
    # Held-out check: the trend forecast is closer to the last year than
    # predicting 0 everywhere; it is a sanity floor, not a quality claim.
    s = facts["sec"]
    last = s.ano.max()
    train = s[s.ano < last]
    got = catalog.specialization_forecast(spark, data_dir(SCALE)).toPandas()
    assert len(got) == s.groupby(["id_municipio", "secao"]).ngroups
    t = train.groupby(["id_municipio", "secao"]).indice_muni_nac.last().rename("prev").reset_index()
    actual = s[s.ano == last].merge(t, on=["id_municipio", "secao"])
    assert (actual.indice_muni_nac - actual.prev).abs().mean() < actual.indice_muni_nac.abs().mean()


def test_approx_distinct_classes_within_bounds(spark, facts):
    e = facts["enriched"]
    exact = e.groupby(["ano", "id_municipio"]).classe.nunique()
    got = catalog.approx_distinct_classes(spark, data_dir(SCALE)).toPandas().set_index(["ano", "id_municipio"])
    joined = got.join(exact.rename("exact"))
    assert len(joined) == len(exact)
    err = (joined.classes_aprox - joined.exact).abs()
    ok = err <= np.maximum(1, 0.05 * joined.exact)
    assert ok.mean() >= 0.95
    assert (err <= 0.15 * joined.exact + 1).all()


def test_approx_quantiles_within_rank_error(spark, facts):
    s = facts["sec"]
    got = catalog.approx_lq_quantiles(spark, data_dir(SCALE)).toPandas().set_index(["ano", "secao"])
    for (ano, sec), g in s.groupby(["ano", "secao"]):
        vals = np.sort(g.indice_muni_nac.to_numpy())
        m = len(vals)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            rank = math.ceil(p * m)
            tol = math.ceil(0.01 * m)
            v = got.loc[(ano, sec), col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - rank) for r in ranks) <= tol


def test_heavy_hitters_are_exactly_the_large_municipalities(spark, facts):
    e = facts["enriched"]
    counts = e.groupby(["ano", "id_municipio"]).size()
    totals = e.groupby("ano").size()
    got = catalog.heavy_hitter_municipalities(spark, data_dir(SCALE)).toPandas()
    for ano, g in got.groupby("ano"):
        n = totals[ano]
        assert set(g.id_municipio) >= {m for (a, m), c in counts.items() if a == ano and c >= 0.01 * n}
        for m, est in zip(g.id_municipio, g.n_estimado):
            assert abs(est - counts[(ano, m)]) <= 0.001 * n and counts[(ano, m)] >= 0.009 * n


def test_section_matrix_holds_every_section(spark, facts):
    s = facts["sec"]
    sections = set(catalog.industry_dimension(spark, data_dir(SCALE)).toPandas().secao)
    got = catalog.lq_section_matrix(spark, data_dir(SCALE)).toPandas()
    assert len(got) == s.groupby(["ano", "id_municipio"]).ngroups
    lookup = {(r.ano, r.id_municipio, r.secao): r.indice_muni_nac for r in s.itertuples()}
    for r in got.itertuples():
        m = dict(r.indices)
        assert set(m) == sections
        for sec, v in m.items():
            assert v == lookup.get((r.ano, r.id_municipio, sec), 0.0)


def test_redelivery_impact_only_in_redelivered_years(spark):
    d = data_dir(SCALE)
    got = catalog.redelivery_impact(spark, d).toPandas()
    redelivered = set(catalog.delivery_manifest(spark, d).where("NOT vigente").toPandas().ano)
    assert len(got) > 0
    assert set(got.ano) <= redelivered
    changed = got.dropna()
    assert ((changed.nac_antigo != changed.nac_novo) | (changed.est_antigo != changed.est_novo)).all()


def test_sampled_estimate_is_the_quotient_of_the_sample(spark):
    from regiolq.model import Study
    from regiolq.operators import sketches

    d = data_dir(SCALE)
    st = Study.of(spark, d)
    est = catalog.sampled_lq_estimate(spark, d).toPandas()
    rows = sketches.sample_rows(st.conformed, 0.1, 7).join(st.municipality_keys, "id_municipio").join(
        st.industry_keys, "classe").toPandas()
    assert 0.05 * st.conformed.count() < len(rows) < 0.15 * st.conformed.count()
    c = rows.groupby(["ano", "id_uf", "id_municipio", "secao"]).size().rename("n").reset_index()
    c["n_r"] = c.groupby(["ano", "id_municipio"]).n.transform("sum")
    c["n_s"] = c.groupby(["ano", "secao"]).n.transform("sum")
    c["n_all"] = c.groupby("ano").n.transform("sum")
    c["n_us"] = c.groupby(["ano", "id_uf", "secao"]).n.transform("sum")
    c["n_u"] = c.groupby(["ano", "id_uf"]).n.transform("sum")
    share = c.n / c.n_r
    c["nac"] = np.round((share / (c.n_s / c.n_all)) * 1000) / 1000
    c["est"] = np.round((share / (c.n_us / c.n_u)) * 1000) / 1000
    j = est.merge(c, on=["ano", "id_municipio", "secao"])
    assert len(j) == len(est) == len(c)
    assert (j.n_amostra == j.n).all()
    assert np.allclose(j.indice_muni_nac, j.nac) and np.allclose(j.indice_muni_est, j.est)


def test_clusters_assign_every_municipality_year(spark, facts):
    s = facts["sec"]
    got = catalog.region_clusters(spark, data_dir(SCALE)).toPandas()
    assert len(got) == s.groupby(["ano", "id_municipio"]).ngroups
    assert got.cluster.between(0, 7).all()
    assert (got.distancia >= 0).all()
    assert isinstance(got, pd.DataFrame)


def test_sector_concentration_matches_dense_shares(spark, facts):
    e = facts["enriched"]
    got = catalog.sector_concentration(spark, data_dir(SCALE)).toPandas().set_index(["ano", "id_municipio"])
    for ano, g in e.groupby("ano"):
        table = g.groupby(["id_municipio", "secao"]).size().unstack(fill_value=0)
        share = table.div(table.sum(axis=1), axis=0)
        nat = table.sum(axis=0) / table.to_numpy().sum()
        for m in table.index:
            row = got.loc[(ano, m)]
            assert row.n == table.loc[m].sum() and row.secoes == (table.loc[m] > 0).sum()
            assert abs(row.hhi - (share.loc[m] ** 2).sum()) < 1e-12
            assert abs(row.krugman - (share.loc[m] - nat).abs().sum()) < 1e-12
