"""Reporting jobs for sales, sellers, deliveries, buyers and finance."""
