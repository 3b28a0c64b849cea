"""Models trained on event data: purchase propensity, product recommendations, spend prediction and bot detection."""
