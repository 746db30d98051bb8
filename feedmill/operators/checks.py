"""Validators for datasets that need no reference data. Sales are excluded because they also need prices."""

from feedmill.datasets import CUSTOMERS, ERASURES, PRODUCTS
from feedmill.operators import customers, erasure, products

CHECKS = {CUSTOMERS: customers.check, PRODUCTS: products.check, ERASURES: erasure.check}
