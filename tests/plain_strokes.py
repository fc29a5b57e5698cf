"""The recognition stages in plain Python, one stroke at a time, for tests to compare with."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

import pyarrow.parquet as pq

UNIT = Decimal("0.0001")
WORDS = {"up", "down", "left", "right"}


def cell(x, y, box):
    """Column-major cell of a 4x4 grid; an axis without extent gives 3."""
    min_x, min_y, width, height = (float(v) for v in box)
    axes = [min(math.floor((float(v) - low) / size * 4), 3) if size else 3
            for v, low, size in ((x, min_x, width), (y, min_y, height))]
    return 4 * axes[0] + axes[1]


def smooth(points, alpha=Decimal("0.8")):
    out = []
    for pos, *xy in points:
        if out:
            xy = [(alpha * before + (1 - alpha) * v).quantize(UNIT, ROUND_HALF_UP) for before, v in zip(out[-1][1:], xy)]
        out.append((pos, *xy))
    return out


def thin(points, tau=2, square=False):
    out = []
    for p in points:
        if out:
            dx, dy = p[1] - out[-1][1], p[2] - out[-1][2]
            if not (max(abs(dx), abs(dy)) >= tau if square else math.sqrt(float(dx) ** 2 + float(dy) ** 2) > tau):
                continue
        out.append(p)
    return out


def direction(a, b):
    dx, dy = b[1] - a[1], b[2] - a[2]
    if abs(dx) >= abs(dy):
        return "right" if dx >= 0 else "left"
    return "up" if dy >= 0 else "down"


def sector(a, b):
    """The heading in steps of 22.5 degrees, before rounding."""
    return ((math.atan2(float(b[2] - a[2]), float(b[1] - a[1])) * 180 / math.pi + 360 + 11.25) % 360) / 22.5


@dataclass
class Stroke:
    """A valid stroke's points ``(pos, x, y)`` and everything that follows from them."""
    points: list
    kept: list = field(init=False)

    def __post_init__(self):
        self.smoothed = smooth(self.points)
        self.kept = thin(self.smoothed)
        steps = list(zip(self.kept, self.kept[1:]))
        self.directions = [direction(a, b) for a, b in steps]
        self.changes = [(b[0], d) for (_, b), d, before in zip(steps, self.directions, [None, *self.directions]) if d != before]
        self.dirs = [d for _, d in self.changes]
        self.headings = [sector(a, b) for a, b in steps]
        self.sectors = s = [round(q) for q in self.headings]
        self.corners = [self.kept[i + 1] for i in range(2, len(s) - 2)
                        if s[i - 2] == s[i - 1] and s[i + 1] == s[i + 2]
                        and 4 <= abs(s[i + 1] - s[i - 1]) <= 12]
        xs, ys = [p[1] for p in self.points], [p[2] for p in self.points]
        self.box = (min(xs), min(ys), max(xs) - min(xs), max(ys) - min(ys))
        self.aspect = float(self.box[3]) / float(self.box[2]) if self.box[2] else None
        self.start_cell, self.end_cell = (cell(*self.points[i][1:], self.box) for i in (0, -1))
        self.corner_cells = [cell(*c[1:], self.box) for c in self.corners]


def check(rows):
    """Why a stroke's distinct rows ``(pos, x, y)`` are not valid, or None."""
    if len({r[0] for r in rows}) < len(rows):
        return "repeated_pos"
    if sorted(r[0] for r in rows) != list(range(1, len(rows) + 1)):
        return "pos_gap"
    if any(v is None for r in rows for v in r[1:]):
        return "null_coordinate"
    return "out_of_range" if any(abs(v) >= 10000 for r in rows for v in r[1:]) else None


class Corpus:
    """All stored strokes, labels and rules of a folder."""

    def __init__(self, folder):
        self.folder = folder
        rows = defaultdict(set)
        for r in self.table("stroke_points"):
            rows[r["stroke_id"]].add((r["pos"], r["x"], r["y"]))
        self.reasons = {s: check(points) for s, points in rows.items()}
        self.strokes = {s: Stroke([(p, *(Decimal(repr(v)).quantize(UNIT, ROUND_HALF_UP) for v in xy)) for p, *xy in sorted(rows[s])])
                        for s, reason in self.reasons.items() if reason is None}
        self.labels = [r | {"label": r["label"].strip()} for r in self.table("stroke_labels") if r["label"] is not None]
        self.char_rules = self.table("char_rules")

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def prefix(self, rule):
        """A rule's words without spaces and capitals; None if it can't match."""
        words = [w.strip().lower() for w in rule["prefix"]]
        return words if words and set(words) <= WORDS else None

    @cached_property
    def rules(self):
        return {(r["char"], tuple(p)) for r in self.char_rules if (p := self.prefix(r))}

    def matches(self, stroke):
        return {char for char, p in self.rules if tuple(stroke.dirs[: len(p)]) == p}

    @cached_property
    def actual(self):
        """The candidates of every stored stroke, joined with commas."""
        return {s: ",".join(sorted(self.matches(self.strokes[s]))) if s in self.strokes else "" for s in self.reasons}

    def classify(self, stroke):
        """``(char, rule_id, prefix length)`` of the best rule whose bounds all hold."""
        best = []
        features = {"dirs": len(stroke.dirs), "end_col": stroke.end_cell // 4, "end_row": stroke.end_cell % 4,
                    "corners": len(stroke.corners), "aspect": stroke.aspect}
        for r in self.char_rules:
            p = self.prefix(r)
            if p and stroke.dirs[: len(p)] == p and r["corner_cell"] in (None, *stroke.corner_cells) and all(
                    (low is None or v is not None and v >= low) and (high is None or v is not None and v <= high)
                    for name, v in features.items() for low, high in [(r[f"min_{name}"], r[f"max_{name}"])]):
                best.append((-len(p), r["char"], r["rule_id"]))
        return (min(best)[1], min(best)[2], -min(best)[0]) if best else (None, None, None)

    @cached_property
    def resolved(self):
        """The agreed label of each labelled stroke, how many it has, and whether they agree."""
        by = defaultdict(list)
        for r in self.labels:
            by[r["stroke_id"]].append(r)
        out = {}
        for s, rows in by.items():
            n, latest = Counter(r["label"] for r in rows), {}
            for r in rows:
                latest[r["label"]] = max(latest.get(r["label"], r["labeled_at"]), r["labeled_at"])
            label = min(n, key=lambda c: (-n[c], -latest[c].timestamp(), c))
            out[s] = (label, len(rows), len(n) == 1)
        return out


def quantize(x, y, width):
    """A pixel on the 200-step grid, with y upward."""
    w = float(min(width, 500))
    return tuple(min(max(math.floor(v * 200.0 / w), 0), 199) for v in (float(int(x)), w * 0.7 - int(y)))


def cut(events):
    """The strokes of a pointer log, as lists of events, by device and first seq."""
    logs, strokes = defaultdict(dict), {}
    for e in events:
        if e["kind"] != "hover":
            logs[e["device_id"]][e["ts"], e["seq"]] = e
    for device, log in logs.items():
        points = []
        for _, e in sorted(log.items()):
            if e["kind"] == "up":
                if points:
                    strokes[device, points[0]["seq"]] = points
                points = []
            elif e["kind"] == "down" or points:
                points.append(e)
    return strokes
