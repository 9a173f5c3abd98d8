from tests.conftest import data_root, sf001, spark  # fixtures shared with the other tests

__all__ = ["data_root", "sf001", "spark"]
