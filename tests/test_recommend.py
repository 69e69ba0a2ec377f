"""Recommendations over invented purchases, against plain Python and against best-sellers."""

import random
from collections import Counter, defaultdict

from ordermart.operators import recommend
from ordermart.operators.recommend import PRIOR_PURCHASES, product_recommendations

SCHEMA = "customer_id string, product_id string, sub_category string"


def by_hand(rows, k):
    bought = defaultdict(dict)
    for customer, product, kind in rows:
        if customer and product:
            bought[customer.strip().upper()][product] = kind or ""
    buyers = Counter(p for own in bought.values() for p in own)
    kind_of = {p: s for own in bought.values() for p, s in own.items()}
    sold = Counter(kind_of[p] for own in bought.values() for p in own)
    votes = defaultdict(Counter)
    for own in bought.values():
        for p in own:
            for q in own:
                if p != q:
                    votes[kind_of[p]][kind_of[q]] += 1 / (len(own) - 1)
    out = {}
    for customer, own in bought.items():
        def chance(kind):
            seen = [votes[kind_of[p]][kind] / total for p in own if (total := sum(votes[kind_of[p]].values()))]
            return (sum(seen) + PRIOR_PURCHASES * sold[kind] / sum(sold.values())) / (len(own) + PRIOR_PURCHASES)
        scores = {p: round(chance(s) * buyers[p] / sold[s], 9) for p, s in kind_of.items() if p not in own}
        out[customer] = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
    return out


def test_matches_plain_python(spark):
    rng = random.Random(3)
    kinds = {f"p{i:02}": (None if i % 7 == 0 else f"s{i % 4}") for i in range(40)}
    products = sorted(kinds)
    rows = [(f"c{rng.randrange(25)}", p, kinds[p]) for p in rng.choices(products, [1 / (i + 1) for i in range(40)], k=260)]
    # One customer has bought all but two products, another everything, a third only one.
    rows += [("most", p, kinds[p]) for p in products[2:]] + [("all", p, kinds[p]) for p in products]
    rows += [("single", "p01", "s1"), (None, "p01", "s1"), ("single", None, "s1"), (" c1\t", "p02", "s2")] + rows[:20]
    got = defaultdict(list)
    for r in product_recommendations(spark.createDataFrame(rows, SCHEMA), 5).orderBy("customer_id", "rank").collect():
        got[r["customer_id"]].append((r["product_id"], r["score"]))
    want = {c: best for c, best in by_hand(rows, 5).items() if best}
    assert got.keys() == want.keys() and len(got["MOST"]) == 2 and "ALL" not in got
    for customer, best in want.items():
        assert [s for _, s in got[customer]] == [s for _, s in best] or max(abs(a[1] - b[1]) for a, b in zip(got[customer], best)) < 2e-9
        assert not {p for p, _ in got[customer]} & {p for c, p, _ in rows if c and c.strip().upper() == customer}
    assert product_recommendations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_customers_who_own_the_best_sellers_get_the_next_ones(spark, monkeypatch):
    # Invented purchases; with two places in front, most recommendations come from further back.
    rng = random.Random(5)
    rows = [(f"c{rng.randrange(12)}", f"p{i:02}", f"s{i % 3}") for i in rng.choices(range(30), [1 / (i + 1) for i in range(30)], k=150)]
    lines = spark.createDataFrame(rows, SCHEMA)
    usual = sorted(tuple(r) for r in product_recommendations(lines, 6).collect())
    monkeypatch.setattr(recommend, "FRONT_PLACES", 2)
    assert usual and sorted(tuple(r) for r in product_recommendations(lines, 6).collect()) == usual


def test_finds_later_purchases_that_best_sellers_miss(spark):
    # Gardeners and cooks buy from two sub-categories each; cooks are fewer, so best-sellers serve gardeners.
    rng = random.Random(8)
    shelves = {"garden": ["tools", "seeds"], "kitchen": ["pans", "knives"]}
    earlier, later = [], set()
    for c in range(300):
        kinds = shelves["kitchen" if c % 3 == 0 else "garden"]
        own = list(dict.fromkeys((f"{k}-{min(int(rng.expovariate(0.2)), 29)}", k) for k in rng.choices(kinds, k=9)))
        earlier += [(f"C{c}", p, k) for p, k in own[:-2]]
        later |= {(f"C{c}", p) for p, _ in own[-2:]}
    got = {(r["customer_id"], r["product_id"]) for r in product_recommendations(spark.createDataFrame(earlier, SCHEMA)).collect()}
    order = [p for p, _ in Counter(p for _, p, _ in earlier).most_common()]
    best_sellers = set()
    for c in {c for c, _, _ in earlier}:
        own = {p for x, p, _ in earlier if x == c}
        best_sellers |= {(c, p) for p in [p for p in order if p not in own][:10]}
    assert len(got & later) > 1.2 * len(best_sellers & later)
