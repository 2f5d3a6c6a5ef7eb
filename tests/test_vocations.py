"""Significance, phases and links against plain versions on small counts."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from regiolq.operators import vocations

SCHEMA = "ano int, id_municipio string, id_microrregiao string, classe string, divisao string, secao int, n long"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    made = []
    for town in range(9):
        for year in [*range(2010, 2016), None]:
            for c in range(8):
                n = draw.choice([0, 1, 2, 5, 40 if (year or 0) > 2012 and c == town % 8 else 3])
                if n:
                    made.append((year, f"m{town}", f"r{town // 2}", f"c{c}", f"0{c // 2 + 1}", c // 3 + 1, n))
    return made


def test_chances_equal_those_from_binomials(spark, rows):
    got = {(r.ano, r.id_municipio, r.divisao): r for r in vocations.significant_specializations(spark.createDataFrame(rows, SCHEMA)).collect()}
    pairs = Counter()
    for ano, town, _, _, division, _, n in rows:
        pairs[ano, town, int(division)] += n
    assert set(got) == set(pairs)
    for year in {k[0] for k in pairs}:
        own = {k: n for k, n in pairs.items() if k[0] == year}
        town, division, total = Counter(), Counter(), sum(own.values())
        for (_, t, d), n in own.items():
            town[t] += n
            division[d] += n
        chance = {}
        for (_, t, d), n in own.items():
            r, m = town[t], division[d]
            ways = sum(math.comb(m, k) * math.comb(total - m, r - k) for k in range(n, min(r, m) + 1))
            chance[year, t, d] = Fraction(ways, math.comb(total, r))
        order = sorted(chance.values())
        passing = [p for i, p in enumerate(order, 1) if p <= Fraction(5 * i, 100 * len(town) * len(division))]
        for key, p in chance.items():
            assert got[key].valor_p == pytest.approx(float(p), abs=2e-9)
            assert got[key].esperado == pytest.approx(town[key[1]] * division[key[2]] / total)
            assert got[key].significativa == bool(passing and p <= max(passing))


def test_extreme_chances():
    found = vocations.chance_of_at_least([5, 1, 100_000, 1], [5, 1_000_000, 100_000, 1], [5, 900_000, 100_000, 1], [5, 2_000_000, 10_000_000, 4])
    assert found.tolist() == [1, 1, 0, 0.25]


def test_phases_are_the_cheapest_split(spark, rows):
    got = {}
    for r in sorted(vocations.vocation_phases(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.id_municipio, r.fase)):
        got.setdefault(r.id_municipio, []).append(tuple(r)[1:])
    for town in {r[1] for r in rows}:
        counts = {}
        for ano, t, _, _, _, section, n in rows:
            if t == town and ano:
                counts.setdefault(ano, Counter())[section] += n
        years = sorted(counts)

        def split(cuts):
            bounds = [0, *cuts, len(years)]
            return [(years[a], years[b - 1], sum((counts[y] for y in years[a:b]), Counter())) for a, b in zip(bounds, bounds[1:])]

        def cost(phases):
            ways = [math.factorial(m.total() + 2) // (2 * math.prod(map(math.factorial, m.values()))) for _, _, m in phases]
            return sum(math.log(w) + math.log(len(years)) for w in ways)

        splits = [split(cuts) for k in range(len(years)) for cuts in combinations(range(1, len(years)), k)]
        best, before, want = min(splits, key=cost), None, []
        for number, (first, last, mix) in enumerate(best, 1):
            rising = before and min((-round(mix[s] / mix.total() - before[s] / before.total(), 9), s) for s in (1, 2, 3))[1]
            want.append((number, first, last, mix.total(), rising))
            before = mix
        assert got[town] == want
    assert any(len(phases) > 1 for phases in got.values())


def test_equal_costs_prefer_few_phases_that_end_early():
    # One section only: telling the rows' sections costs nothing, each phase its end.
    assert vocations.best_split(np.array([[3], [4], [5]]), 1) == [3]


def test_links_join_what_all_close_pairs_join(spark, rows):
    got = vocations.industry_links(spark.createDataFrame(rows, SCHEMA)).collect()
    for year in {r[0] for r in rows}:
        n, region, sector = Counter(), Counter(), Counter()
        for ano, _, r, c, _, _, k in rows:
            if ano == year:
                n[r, c] += k
                region[r] += k
                sector[c] += k
        special = {c: {r for r in region if n[r, c] * sum(n.values()) > region[r] * sector[c]} for c in sector}
        pairs = [(-Fraction(len(special[a] & special[b]), max(len(special[a]), len(special[b]))), a, b) for a, b in combinations(sorted(sector), 2) if special[a] & special[b]]
        group, want = {c: {c} for c in sector}, []
        for close, a, b in sorted(pairs):
            if b not in group[a]:
                want.append((year, a, b, float(-close)))
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
        assert sorted(tuple(r) for r in got if r.ano == year) == sorted(want)


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (vocations.significant_specializations, vocations.vocation_phases, vocations.industry_links):
        assert job(none).count() == 0
