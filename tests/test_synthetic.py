import numpy as np
import pytest
from fraudsieve.plans.ingestion import synthetic_transactions
from tests.odd_tables import make_edge_case_tables


def test_synthetic_row_count_matches_labelled_table(spark, odd_dir):
    assert synthetic_transactions(spark, odd_dir).count() == len(
        make_edge_case_tables()["card_txns"]
    )
