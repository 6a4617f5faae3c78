"""What an executed plan has done."""


def _most(node):
    """The most rows that any step of an executed plan put out."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _most(node.executedPlan())
    if name.endswith("QueryStage"):
        return _most(node.plan())
    rows = node.metrics().get("numOutputRows")
    below = node.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(_most(below.apply(i)) for i in range(below.size()))])


def most_rows(df):
    """The most rows that any step put out, after ``df`` was collected."""
    return _most(df._jdf.queryExecution().executedPlan())
