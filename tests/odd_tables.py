"""Small input tables full of awkward rows. All payments and all corrupted text are made up for the tests."""

from datetime import datetime, timedelta

import numpy as np

from fraudsieve.schema import CARD_FIELDS
from tests.support import FEATURES, INF, NAN

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 0, 30)
N_LABELLED = 240
FIRST_INCOMING_ID = 1_000


def make_edge_case_tables():
    rng = np.random.default_rng(7)
    labelled_txns = _make_card_txns(rng)
    incoming_txns = _make_incoming_txns(rng)
    files, lines = _make_uploads(rng)
    return {
        "card_txns": labelled_txns,
        "incoming_txns": incoming_txns,
        "txn_outcomes": _make_txn_outcomes(rng),
        "form_requests": _make_form_requests(),
        "csv_files": files,
        "csv_lines": lines,
        "model_scores": _make_model_scores(rng, labelled_txns),
        "scoring_models": [
            {"model_id": model_id, "model_name": f"Modèle, n° {model_id}"}
            for model_id in (1, 2, 4, 9)
        ],
        "scorer_terms": _make_scorer_terms(rng),
        **_make_saved_trees(rng),
    }


def _make_payment(rng, txn_id, is_fraud):
    values = rng.normal(1.5 * is_fraud, 1, len(FEATURES)).round(3).tolist()
    return dict(zip(FEATURES, values)) | {
        "txn_id": txn_id,
        "bank_id": [1, 1, 2, 3, None, 1][txn_id % 6],
        "txn_time": (
            None if txn_id % 17 == 0 else START + timedelta(minutes=37 * (txn_id % 100))
        ),
        "v7": 0.25,
        "amount": 9.99 if txn_id % 3 == 0 else round(rng.lognormal(3 + is_fraud, 1), 2),
    }


def _make_card_txns(rng):
    rows = [
        _make_payment(rng, n, n % 8 == 0) | {"class_label": float(n % 8 == 0)}
        for n in range(N_LABELLED)
    ]
    edge_cases = [
        {"v1": None},
        {"v2": NAN, "amount": INF},
        {"v28": -INF, "class_label": 1.0},
        {"amount": None, "class_label": 1.0},
        {"amount": NAN, "class_label": None},
        {"class_label": NAN},
        {"class_label": INF},
        {"class_label": 0.5},
        {"class_label": -1.0},
        {"class_label": 2.0, "bank_id": 4},
        {"amount": -950.0},
        {"amount": 0.0},
        {"amount": 1e9},
        dict.fromkeys(FEATURES),
    ]
    for index, overrides in enumerate(edge_cases):
        rows[8 * index + 1] |= overrides
    return rows + [rows[0] | {"txn_id": -n} for n in range(1, 12)]


def _make_incoming_txns(rng):
    ids = [3, 9, *range(FIRST_INCOMING_ID, FIRST_INCOMING_ID + 60)]
    rows = [_make_payment(rng, txn_id, txn_id % 5 == 0) for txn_id in ids]
    for row in rows:
        delay = timedelta(minutes=[-5, 1, 60, 61, 30_000][row["txn_id"] % 5])
        row["received_at"] = (row["txn_time"] or START) + delay
    for row, overrides in zip(
        rows[5::7],
        [{"v3": None}, {"amount": NAN}, {"v7": INF}, {"amount": -INF}, {"v1": 1e6}],
    ):
        row |= overrides
    return rows + rows[4:7] + [rows[10]] * 30


def _make_txn_outcomes(rng):
    ids = [
        *range(0, 80, 3),
        33,
        41,
        *range(FIRST_INCOMING_ID, FIRST_INCOMING_ID + 45),
        777_777,
        888_888,
    ]
    rows = [
        {
            "txn_id": txn_id,
            "reported_at": START + timedelta(minutes=45 * int(rng.integers(4))),
            "class_label": [0.0, 1.0, 0.0, 1.0, None, NAN, 2.0][rng.integers(7)],
        }
        for txn_id in ids * 3
    ]
    return rows + rows[:10]


def _make_form_requests():
    complete_entries = [(name, n / 10) for n, name in enumerate(CARD_FIELDS)]
    entry_lists = [
        complete_entries,
        complete_entries[::-1],
        [],
        None,
        [
            None,
            (None, 1.0),
            ("v1", 2.0),
            (" V1", 3.0),
            ("Ｖ１", 4.0),
            ("Time", 5.0),
            ("Time", 6.0),
        ],
        [("V1", 1.0), ("Amount", 5.0), ("V1", NAN)],
        [("V1", None), ("V1", 2.0), ("Amount", INF)],
        [("V2", None)],
        [("Amount", float(n)) for n in range(2_000)],
    ]
    rows = [
        {"request_id": n, "submitted_at": START, "entries": entries}
        for n, entries in enumerate(entry_lists)
    ]
    return rows + rows[3:6]


def _make_uploads(rng):
    def make_valid_line(label):
        return ",".join(
            map(str, [*rng.normal(2 * label, 1, len(CARD_FIELDS)).round(3), label])
        )

    uploads = [
        (
            ",".join([*CARD_FIELDS, "Class"]),
            [make_valid_line(int(n % 4 == 0)) for n in range(40)] + ["1,2", "", "  \r"],
        ),
        (
            '\ufeff"Class", Amount ,"V1","Fee, in €","say ""hi"""\r',
            [
                '"1", 5.5 ,NA,,"2"\r',
                "1.0e+00,.5,5.,+1E-3,null",
                '0.0,"",NaN,nan, N/A \r',
                "-0,7,NULL,1,1",
                "0,7,1,1,1",
                "0,7,1,1,1",
                *(
                    f"0,{cell},1,1,1"
                    for cell in (
                        "$5",
                        "inf",
                        "0.5d",
                        "0x1F",
                        "1e999",
                        "−1",
                        "٣",
                        "1.2.3",
                        "-",
                        "na",
                    )
                ),
                '0,"1,234.5",1,1',
                '0,"1,234.5",1,1,1',
                '0,"5,1,1,1',
                "0,5 5,1,1,1",
                "0,\t5,1,1,1",
                "0,5,1,1,1,",
                "True,5,1,1,1",
                "NA,5,1,1,1",
                "0.5,5,1,1,1",
                "1e30,5,1,1,1",
                "Class,Amount,V1,Fee,Note",
                "1," * 16_000,
            ],
        ),
        ("Amount,Class", []),
        ("V1,Amount", ["1,2"]),
        ("amount,class", ["1,0", " "]),
        ("Amount;Class", ["1;0"]),
        ('Amount,"Amount",Class', ["1,1,0"]),
        (None, ["1,0"]),
    ]
    files = [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "uploaded_at": START,
            "header_line": header,
        }
        for file_id, (header, _) in enumerate(uploads)
    ]
    file_lines = [
        (file_id, line) for file_id, (_, lines) in enumerate(uploads) for line in lines
    ] + [(99, "1,0")]
    return files, [
        {"line_id": 3 * n, "file_id": file_id, "line_text": line}
        for n, (file_id, line) in enumerate(file_lines)
    ]


def _make_model_scores(rng, labelled_txns):
    def sample_score(model_id, is_fraud):
        score = float(np.clip(rng.normal(0.3 + 0.3 * is_fraud, 0.2), 0, 1))
        return {
            0: -1.0,
            1: round(score, 2),
            2: score,
            3: round(score * 4) / 4,
            4: 0.0,
        }.get(model_id, score)

    single_class_models = {5: 0.0, 6: 1.0}
    rows = [
        {
            "txn_id": payment["txn_id"],
            "model_id": model_id,
            "bank_id": payment["bank_id"],
            "score": sample_score(model_id, payment["class_label"] == 1),
        }
        for model_id in range(7)
        for payment in labelled_txns
        if model_id not in single_class_models
        or payment["class_label"] == single_class_models[model_id]
    ]
    for row, invalid_score in zip(rows[::23], [None, NAN, 99.0, INF] * 12):
        row["score"] = invalid_score
    return rows + rows[::5] + [rows[300]] * 600 + [rows[300] | {"txn_id": 999_999}]


def _make_scorer_terms(rng):
    terms = [
        {
            "term": name,
            "center": 0.1,
            "spread": 100.0 if name == "amount" else 1.5,
            "weight": rng.normal(0.2, 0.2),
        }
        for name in reversed(FEATURES)
    ]
    return [{"term": "intercept", "center": 0.0, "spread": 1.0, "weight": -2.0}, *terms]


def _make_saved_trees(rng):
    """Build two models: four random trees on all features (one is a single leaf), and a tree on three reordered ones."""
    models = {5: (FEATURES, [0, 3, 5, 5]), 2: (["v9", "amount", "v1"], [4])}

    def build_subtree(node_no, depth, n_features):
        node = {"node_no": node_no, "fraud_share": rng.integers(5) / 4}
        if depth == 0:
            return [
                node
                | {"feature_no": -1, "threshold": 0.0, "left_no": -1, "right_no": -1}
            ]
        left, right = 3 * node_no + 2, 3 * node_no + 1
        split = {
            "feature_no": rng.integers(n_features) + 1,
            "threshold": [0.0, 0.3][depth % 2],
        }
        descendants = build_subtree(right, depth - 1, n_features) + build_subtree(
            left, rng.integers(depth), n_features
        )
        return [*descendants, node | split | {"left_no": left, "right_no": right}]

    scalers = [
        {
            "saved_model_id": model_id,
            "feature_no": n,
            "feature": name,
            "center": 9.99 * (name == "amount"),
            "spread": 3,
        }
        for model_id, (features, _) in models.items()
        for n, name in enumerate(features, 1)
    ]
    nodes = [
        node | {"saved_model_id": model_id, "tree_no": tree_no}
        for model_id, (features, depths) in models.items()
        for tree_no, depth in enumerate(depths, 1)
        for node in build_subtree(0, depth, len(features))
    ]
    return {"saved_scalers": scalers[::-1], "saved_tree_nodes": nodes}
