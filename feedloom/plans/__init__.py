"""End-to-end plans: the load itself and views of what a load leaves."""
