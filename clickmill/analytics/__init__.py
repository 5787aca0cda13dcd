"""Warehouse reports on products and prices, sales, user journeys, customers and traffic."""
