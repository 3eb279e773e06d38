"""Plain-Python reference of the stream axis, tiles and layout.

Built row by row from the enriched rows (computed by DuckDB from the
reference SQL), so the Spark plans are checked against an independent,
brute-force reading of the rules.
"""

from __future__ import annotations

from collections import defaultdict

ENTRY_KEYS = [
    "AREA", "WB", "GAZETTED_NAME", "LOCAL_NAME_1", "LOCAL_NAME_2", "SYSTEM_SITE", "RUN_TYPE", "POP_ID",
    "CU_INDEX", "CU_NAME", "SPECIES_QUALIFIED", "IS_INDICATOR",
]
MASTER_KEYS = ["AREA", "WB", "SYSTEM_SITE", "DISPLAY_NAME", "POP_ID", "IS_INDICATOR", "CU_INDEX", "CU_NAME", "ESC_AVAILABLE"]
PMAX_LABELS = ["Low [0, 0.25)", "Med/Low [0.25, 0.50)", "Med/High [50, 0.75)", "High [0.75, 1]"]
LEGEND = ["True Abundance", "Relative Abundance", "Presence/Absence", "Unknown", "No Escapement", "Not Inspected/No Record"]


def title(text):
    if text is None:
        return None
    out, prev = [], None
    for i, ch in enumerate(text.lower()):
        starts = i == 0 or not (prev.isalpha() or prev.isnumeric() or prev in "'.")
        out.append(ch.upper() if starts else ch)
        prev = ch
    return "".join(out)


def nulls_last(values):
    return tuple((v is None, v if v is not None else 0) for v in values)


def group_rows(enriched):
    return [dict(r, FOCUS_GROUP=r["FOCUS_SPECIES"]) for r in enriched if r["SPECIES"] == r["FOCUS_SPECIES"]]


def entries_of(rows):
    acc = {}
    for r in rows:
        key = (r["FOCUS_GROUP"],) + tuple(r[k] for k in ENTRY_KEYS)
        acc[key] = acc.get(key, False) or (r["ESCAPEMENT"] is not None and r["ESCAPEMENT"] > 0)
    return [dict(zip(["FOCUS_GROUP"] + ENTRY_KEYS, k), ESC_AVAILABLE=v) for k, v in acc.items()]


def name_master(rows, overrides):
    entries = entries_of(rows)
    run_types = defaultdict(set)
    for e in entries:
        run_types[(e["FOCUS_GROUP"], e["WB"])].add(e["RUN_TYPE"])
    over = {}
    for name_title, display in overrides:
        over[name_title] = min(display, over.get(name_title, display))
    distinct = set()
    for e in entries:
        t = title(e["WB"])
        if t in over:
            d = over[t]
        elif len(run_types[(e["FOCUS_GROUP"], e["WB"])]) >= 2:
            d = f"{t} (Run{e['RUN_TYPE'] if e['RUN_TYPE'] is not None else 'NA'})"
        else:
            d = t
        e = dict(e, DISPLAY_NAME=d)
        distinct.add((e["FOCUS_GROUP"],) + tuple(e[k] for k in MASTER_KEYS))
    by_group = defaultdict(list)
    for t in distinct:
        by_group[t[0]].append(dict(zip(["FOCUS_GROUP"] + MASTER_KEYS, t)))
    rest = [c for c in MASTER_KEYS if c not in ("CU_INDEX", "DISPLAY_NAME")]
    out = []
    for g, items in by_group.items():
        items.sort(key=lambda m: nulls_last([m["CU_INDEX"], m["DISPLAY_NAME"]] + [m[c] for c in rest]))
        n = len(items)
        for pos, m in enumerate(items, 1):
            y = m["IS_INDICATOR"]
            style = (None, None, None) if y is None else ("bold", 0.5, "grey60") if y == "Y" else ("plain", 0.25, "grey92")
            out.append(dict(m, FONT_FACE=style[0], LINE_WIDTH=style[1], LINE_COLOR=style[2], ORDER=n - pos + 1))
    return out


def on_axis(rows, master):
    axis = defaultdict(list)
    for m in master:
        axis[(m["FOCUS_GROUP"], m["WB"], m["POP_ID"])].append(m)
    for r in rows:
        hits = axis.get((r["FOCUS_GROUP"], r["WB"], r["POP_ID"])) or [None]
        for m in hits:
            yield dict(r, DISPLAY_NAME=m and m["DISPLAY_NAME"], ORDER=m and m["ORDER"])


def pmax_category(p):
    if p is None:
        return None
    for bound, label in ((0.25, PMAX_LABELS[0]), (0.5, PMAX_LABELS[1]), (0.75, PMAX_LABELS[2])):
        if p < bound:
            return label
    return PMAX_LABELS[3] if p <= 1 else None


def pmax_tiles(rows, master):
    out = []
    for r in on_axis(rows, master):
        cat = pmax_category(r["PMAX"])
        out.append(dict(r, PMAX_CAT=cat, PMAX_CAT_RANK=PMAX_LABELS.index(cat) + 1 if cat else None))
    return out


def status(esc, presence):
    avail = False if esc is None or esc == 0 else (True if esc > 0 else None)
    if avail is False and (presence in ("NOT INSPECTED", "UNKNOWN") or presence is None):
        return "Not Inspected"
    if avail is False and presence == "NONE OBSERVED":
        return "No Escapement"
    if avail is False and esc == 0 and presence == "PRESENT":
        return "No Escapement"
    if avail is True and presence in ("PRESENT", "NONE OBSERVED"):
        return "Escapement"
    return "Other"


def method(text):
    if text is None:
        return None
    for pattern, label in (
        ("TYPE-6", "Presence/Absence"), ("TYPE-5", "Relative Abundance"), ("TYPE-4", "Relative Abundance"),
        ("TYPE-3", "Relative Abundance"), ("TYPE-2", "True Abundance"), ("TYPE-1", "True Abundance"),
        ("RELATIVE", "Relative Abundance"), ("UNKNOWN", "Unknown"),
    ):
        if pattern in text:
            return label
    return None


def status_method(st, me):
    raw = me if st == "Escapement" else st
    if raw in ("Not Inspected", "No Record"):
        return "Not Inspected/No Record"
    return raw if raw in LEGEND else None


def method_tiles(rows, master):
    joined = list(on_axis(rows, master))
    cells = defaultdict(int)
    seen = set()
    species_years = defaultdict(set)
    names = defaultdict(set)
    for m in master:
        names[m["FOCUS_GROUP"]].add(m["DISPLAY_NAME"])
    for r in joined:
        g = r["FOCUS_GROUP"]
        species_years[g].add((r["SPECIES"], r["ANALYSIS_YR"]))
        if r["DISPLAY_NAME"] is None:
            names[g].add(None)
        seen.add((g, r["SPECIES"], r["ANALYSIS_YR"], r["DISPLAY_NAME"]))
        sm = status_method(status(r["ESCAPEMENT"], r["ADULT_PRESENCE"]), method(r["ESTIMATE_CLASSIFICATION"]))
        cells[(g, r["DISPLAY_NAME"], r["ANALYSIS_YR"], sm, r["SPECIES"])] += 1
    for g, sy in species_years.items():
        for sp, yr in sy:
            for name in names[g]:
                if (g, sp, yr, name) not in seen:
                    cells[(g, name, yr, "Not Inspected/No Record", sp)] += 1
    return [dict(zip(["FOCUS_GROUP", "DISPLAY_NAME", "ANALYSIS_YR", "STATUS_METHOD", "SPECIES"], k), N=v) for k, v in cells.items()]


def layout(master, sockeye="Sockeye"):
    by_group = defaultdict(list)
    for m in master:
        by_group[m["FOCUS_GROUP"]].append(m)
    labels, cuts = [], []
    for g, items in by_group.items():
        items.sort(key=lambda m: m["ORDER"])
        n = len(items)
        seen, bounds = set(), []
        for m in items:
            first = m["CU_INDEX"] not in seen
            seen.add(m["CU_INDEX"])
            if first and m["ORDER"] != 1:
                cuts.append({"FOCUS_GROUP": g, "CUT": m["ORDER"] - 0.5, "HEIGHT": n * 0.2 + 2})
            if first or m["ORDER"] == n:
                bounds.append(m)
        group_labels = []
        for i, m in enumerate(bounds):
            nxt = bounds[i + 1]["ORDER"] if i + 1 < len(bounds) else None
            if g == sockeye:
                mid = (nxt + m["ORDER"]) / 2 - 1 if nxt is not None else m["ORDER"] - 0.5
            else:
                mid = (nxt + m["ORDER"]) / 2 - 0.5 if nxt is not None else None
            if mid is None:
                continue
            x = mid * 2 - n
            pos = x - 0.5 if x < 0 else (x + 0.5 if x > 0 else x)
            group_labels.append({"FOCUS_GROUP": g, "CU_INDEX": m["CU_INDEX"], "CU_NAME": m["CU_NAME"], "MIDPOINT": mid, "LABEL_POS": pos})
        lengths = [len(lb["CU_INDEX"]) for lb in group_labels if lb["CU_INDEX"] is not None]
        for lb in group_labels:
            lb["BUFFER"] = max(lengths) if lengths else None
        labels += group_labels
    return labels, cuts
