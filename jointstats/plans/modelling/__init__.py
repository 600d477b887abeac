"""Models that predict the provider's account tier from the merchant's customer features."""
