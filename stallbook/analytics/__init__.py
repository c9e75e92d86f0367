"""Manager, shop, seller, order and product analytics using the report's metric definitions."""
