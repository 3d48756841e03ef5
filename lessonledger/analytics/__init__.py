"""Analytics on lessons, prices and exchange rates beyond the three standard reports."""
