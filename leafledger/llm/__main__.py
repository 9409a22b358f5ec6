from leafledger.cli import main
from leafledger.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
