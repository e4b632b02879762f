"""Merkle manifests, prefix trees and URL rules against brute force on small tables built here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from perkline.llm import merkle, prefix_tree, url_rules

rng = random.Random(11)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest(spark):
    # Group sizes around full runs and full blocks.
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 4096, "z": 4097, "Z": 300}
    rows = [(i, g, None if i % 7 == 0 else f"text {i}") for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "no id"), (4, "a", "text 4")]
    df = spark.createDataFrame(rows, "id long, kind string, text string").repartition(5)
    df = df.withColumns({c: F.lit("clash") for c in ("tree", "position", "digest", "item", "witness", "root", "place")})
    leaf = merkle.leaf_digest(F.col("id"), F.col("text"))
    changed = merkle.leaf_digest(F.col("id"), F.concat("text", F.lit("!")))
    found = merkle.merkle_manifest(df, leaf, "kind", "id", "id", "kind", changed.alias("changed"))
    found = found.select("*", merkle.folded_root(F.col("leaf"), F.col("witness")).alias("folded"),
                         merkle.folded_root(F.col("item.changed"), F.col("witness")).alias("tampered")).collect()

    def digest(i, text):
        return sha(*["-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)])

    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: top([d for _, d in sorted((-1 if i is None else i, digest(i, t)) for i, k, t in rows if k == g)])
                for g in groups}
    assert sorted((r["item"].kind or "-", r.leaf) for r in found) == sorted((g or "-", digest(i, t)) for i, g, t in rows)
    for r in found:
        assert (r.subroot, r.root, r.folded) == (subroots[r["item"].kind], top(list(subroots.values())), r.root)
        assert (r.tampered == r.root) == (r.leaf == r["item"].changed)
    assert merkle.merkle_manifest(df.limit(0), leaf, "kind", "id", "id").count() == 0


def brute_nodes(paths):
    """``conv_id, depth, parent, n_convs, n_children, n_leaves, saved, ends`` of every beginning."""
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
    out = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        out.append((
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), sum(len(q) == len(p) + 1 for q in below),
            sum(not any(o[:len(q)] == q and len(o) == len(q) + 1 for o in below) for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
            sha(",".join(map(str, sorted(c for c in m if paths[c] == p))))))
    return out


@pytest.mark.parametrize("tree_turns", [100_000, 5])
def test_prefix_nodes(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(prefix_tree, "TREE_TURNS", tree_turns)
    # Made-up turns: few texts, so that many conversations begin alike.
    turns = [("user", "hi"), ("bot", "hi"), ("user", ""), ("user", "x" * 5000), ("user", "ü")]
    paths = {c: tuple(rng.choice(turns) for _ in range(rng.randrange(5))) for c in range(150)}
    paths |= {-70_000: (turns[0],), 900_000: (turns[0],), 1000: tuple(turns * 30), 1001: tuple(turns * 29)}
    rows = [(c, i or None, r or None, t or None) for c, path in paths.items() for i, (r, t) in enumerate(path)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id long, turn int, role string, text string")
    df = df.withColumns({c: F.lit("clash") for c in ("id", "size", "place", "owned", "leaf", "key")})
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    order = lambda row: [(v is not None, v) for v in row]
    found = [tuple(r) for r in prefix_tree.prefix_nodes(df, ids).collect()]
    assert sorted(found, key=order) == sorted(brute_nodes(paths), key=order)
    assert prefix_tree.prefix_nodes(df.limit(0)).count() == 0


def test_radix_tree_layouts():
    tree, ids = prefix_tree.PrefixTree(), [bytes([b]) + rng.randbytes(15) for b in range(256)]
    rng.shuffle(ids)
    for n, i in enumerate(ids + ids):
        tree.add(i, [n % 256], n)
        assert tree.root.branch(i[0]).prefix == i
    assert [r[4] for r in tree.beginnings()] == [512] + [2] * 256


def test_url_rules(spark, monkeypatch):
    hosts = ["", "com", "a.com", "b.a.com", "xa.com", "c.b.a.com", "org", "a.org", "com.org", "a.com:80"]
    paths = ["/", "/x", "/x/", "/x/y/", ""]
    rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(25)}
    urls = [f"{rng.choice(['http://', 'S3://', 'x://u://'])}{rng.choice(hosts).upper()}{rng.choice(paths)}{end}"
            for _ in range(400) for end in ("", "z", "?q=/x/#a", "#/")]
    urls += [None, "", "no scheme/x", "://", "http://a.com/\nx", "http://a.com" + "/x" * 50_000] + ["http://b.a.com/x/"] * 900
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, "http://a.com/")], "page_id long, url string")
    pages = pages.withColumns({c: F.lit("clash") for c in ("host", "path", "key", "slice", "rule", "page")})
    table = spark.createDataFrame([(h + p, v) for (h, p), v in rules.items()] + [("org/", "block"), ("org/", "allow"),
                                                                                (None, "block")], "rule string, verdict string")
    rules["org", "/"] = "block"

    def judged(url):
        rest = (url or "").partition("://")[2]
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host):].partition("?")[0].partition("#")[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
                if path.startswith(p) and (not h or host == h or host.endswith("." + h))]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}
    assert len(found) == len(urls) + 1
    for i, url in enumerate(urls):
        assert found[i] == judged(url), url
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}
