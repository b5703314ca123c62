"""Dashboard and alert queries over the stored rates, in the rate table's time zone."""
