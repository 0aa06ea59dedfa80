"""Business reports on revenue, buyers, fulfillment, payments and the catalog."""
