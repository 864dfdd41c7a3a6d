"""Composed plans: quote context, execution quality, diagnostics and the whole report job."""
