"""DataFrame transformations that turn raw downloads into standard reports."""
